"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the stage before has kept and returns
those that it keeps itself, with the columns of the documents table; the last
one returns the mix.  ``run`` stores the result of each stage before the next
one starts, so a stage is computed once and survives lost executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import decontamination, jaccard_join, language_id, quality_rules, source_mix
from feedpulse.sources.messages import table_path
from feedpulse.sources.sinks import stored


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    model = language_id.fit_language_model(docs.where(~language_id.is_held_out()).select("text", "lang"))
    found = language_id.predict_languages(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.with_ledger(docs).where(quality_rules.passes(quality_rules.POLICIES["v1"])).select("row.*")


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``row_no``, a number that tells the rows apart, and ``row``, all columns.

    That number is the doc_id where no row lacks it or shares it.  Else the
    rows are numbered anew, and stored with their texts, as the numbers have
    to stay the same whenever they are read.
    """
    own = F.expr("try_cast(doc_id AS BIGINT)")
    n, different = docs.agg(F.count(F.lit(1)), F.count_distinct(own)).first()
    if n == different:
        return docs.select(own.alias("row_no"), F.struct("*").alias("row"))
    return stored(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("row")), "numbered-rows")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest doc_id.

    A doc_id may be null or come several times.
    """
    rows = numbered_rows(docs)
    groups = jaccard_join.similar_groups(rows.selectExpr("row_no AS doc_id", "row.text")).selectExpr(
        "doc_id AS row_no", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    kept = (groups.join(rows.selectExpr("row_no", "row.doc_id"), "row_no")
            .groupBy("component_id").agg(first.alias("first")).select("first.row_no"))
    dropped = groups.select("row_no").join(kept, "row_no", "left_anti")
    return rows.join(dropped, "row_no", "left_anti").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated with benchmark items."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return decontamination.contamination(hits).where("NOT contaminated").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the mix, with ``copies``, the times that each is taken."""
    # The texts stay out of the mixing, which sorts its rows several times.
    rows = numbered_rows(docs)
    sizes = stored(source_mix.document_sizes(rows.select("row_no", "row.*"), ["row_no"]), "document-sizes")
    taken = source_mix.mix_sources(sizes, keep=["row_no"]).where("taken > 0").selectExpr("row_no", "taken DIV size AS copies")
    return rows.join(taken, "row_no").selectExpr("row.*", "copies")


STAGES = [
    ("language_id", identified_languages),
    ("quality_rules", good_quality),
    ("near_duplicates", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace('_', '-')}")
    return docs
