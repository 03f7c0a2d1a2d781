"""Archive shapes: post documents, metric documents, and reading them back.

A post document is the post object of a listing, flattened for a document
store: top-level JSON nulls are dropped, strings stay as they are, numbers
and booleans become their text (whole numbers without a fraction), nested
objects become compact JSON text with keys sorted at every level, and arrays
stay arrays.  The post is carried as a VARIANT from the single parse, so
``[1]`` (an array) and ``"[1]"`` (text) stay distinct.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import (
    document_value_sql,
    field_sql,
    scalar_text_sql,
    json_type_sql,
    text_to_bigint_sql,
    text_to_double_sql,
)
from feedpulse.operators.metrics import metrics_long
from feedpulse.schema import STATUS_OK


def post_document_sql(post: str) -> str:
    """SQL of the archive document of a post VARIANT, as JSON text."""
    entries = f"try_variant_get({post}, '$', 'map<string,variant>')"
    flattened = f"transform_values({entries}, (k, v) -> {document_value_sql('v')})"
    return f"to_json(map_filter({flattened}, (k, v) -> v IS NOT NULL))"


def post_document(post: str) -> Column:
    """The archive document of a post VARIANT (a SQL expression), as JSON text."""
    return F.expr(post_document_sql(post))


def post_documents(classified: DataFrame) -> DataFrame:
    """One archive document per distinct ok message: seq, id, document."""
    ok = classified.where(F.col("status") == STATUS_OK).dropDuplicates(["seq"])
    post_id = field_sql("post", "$.id")
    return ok.selectExpr("seq", f"{scalar_text_sql(post_id, json_type_sql(post_id))} AS id",
                         f"{post_document_sql('post')} AS document")


def metric_documents(wide: DataFrame, written_at: Column | None = None,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Seven metric documents per window, values as text, with a write time.

    ``written_at`` defaults to the query's current timestamp, which is the
    same for all rows of one write.
    """
    ts = F.current_timestamp() if written_at is None else written_at
    return metrics_long(wide, keys).withColumn("written_at", ts)


def archive_post_fields(archived: DataFrame) -> DataFrame:
    """Typed post fields read back from stored post documents.

    Text fields are the stored text; flags are true when the text is "true"
    in any case; numbers parse from their text (the count truncated toward
    zero).  Absent keys give null.
    """
    parsed = archived.selectExpr("object_id", "id", "archived_at",
                                 "try_parse_json(document) AS _doc")

    def text(name: str) -> str:
        return f"variant_get(_doc, '$.{name}', 'string')"

    def flag(name: str) -> str:
        return f"lower({text(name)}) = 'true'"

    return parsed.selectExpr(
        "object_id", "id", "archived_at",
        f"{text('title')} AS title",
        f"{flag('over_18')} AS over_18",
        f"{flag('is_original_content')} AS is_original_content",
        f"{text('author')} AS author",
        f"{text('domain')} AS domain",
        f"{text_to_double_sql(text('created_utc'))} AS created_utc",
        f"{text_to_bigint_sql(text('subreddit_subscribers'))} AS subreddit_subscribers",
    )
