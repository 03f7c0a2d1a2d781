"""Parse raw poll responses, classify them and unwrap the post.

Every body is parsed exactly once, into a VARIANT, and all later steps
navigate that variant.  Classification never fails on data:

* ``malformed`` - null, not valid JSON, or valid JSON that is not an object;
* ``api_error`` - an object with both top-level keys ``message`` and
  ``error`` (either may hold null) whose ``error``, as a number or numeric
  text, is 403 or 429;
* ``ok`` - ``data.children`` is a non-empty array whose first element's
  ``data`` is an object with a non-null scalar ``id``;
* ``no_post`` - any other object (other error codes, an ``error`` key
  without ``message``, empty listings, posts without id).

Only the first child of a listing is read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions import (
    coerce_bigint_sql,
    coerce_double_sql,
    coerce_flag_sql,
    field_sql,
    json_type_sql,
    scalar_text_sql,
    text_to_double_sql,
    tokenize,
)
from feedpulse.schema import (
    FORBIDDEN_LITERAL,
    STATUS_API_ERROR,
    STATUS_MALFORMED,
    STATUS_NO_POST,
    STATUS_OK,
)

# Path of the polled post inside a listing body, which is the first element of a list.
POST_PATH = "$[0].data.children[0].data"

# JSON error codes that mark a body as an API error.
API_ERROR_CODES = (403, 429)

# A body whose first non-blank character opens an object.
_OBJECT_START = r"r'^[ \t\n\r]*\{'"


def _q(name: str) -> str:
    return f"`{name}`"


def status_sql(value_col: str, listed: str = "_list") -> str:
    """SQL of the status of a body ``value_col`` parsed into the list ``listed`` (see :func:`classify`)."""
    whole = f"try_variant_get({listed}, '$[1]', 'bigint') <=> xxhash64({_q(value_col)})"
    msg, err = field_sql(listed, "$[0].message"), field_sql(listed, "$[0].error")
    err_text = f"variant_get({err}, '$', 'string')"
    error_code = (f"CASE WHEN {json_type_sql(err)} IN ('number', 'string') "
                  f"THEN {text_to_double_sql(err_text)} END")
    # A path into a non-object yields SQL NULL, so a present id implies that
    # the post is an object.
    post_id = field_sql(listed, POST_PATH + ".id")
    codes = ", ".join(str(c) for c in API_ERROR_CODES)
    return (f"CASE WHEN NOT ({whole}) OR NOT ({_q(value_col)} RLIKE {_OBJECT_START}) "
            f"THEN '{STATUS_MALFORMED}' "
            f"WHEN {msg} IS NOT NULL AND {err} IS NOT NULL AND {error_code} IN ({codes}) "
            f"THEN '{STATUS_API_ERROR}' "
            f"WHEN {post_id} IS NOT NULL AND {json_type_sql(post_id)} IN ('string', 'number', 'boolean') "
            f"THEN '{STATUS_OK}' ELSE '{STATUS_NO_POST}' END")


def classify(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and ``post`` (the first child's post, as a VARIANT).

    ``post`` is set for ok rows only.  All input columns are kept.
    """
    cols = [_q(c) for c in df.columns]
    # The parsed body and its status come out of one-row generators: filters on
    # the status stop at the generator instead of being pushed below it, where
    # Spark would inline (and so repeat) the parse for every reference.
    # The parser stops after the first value.  So the body is parsed in a list
    # with its own hash behind it, which is the second element only if nothing
    # else follows the body.  The body stays in that list, as taking it out
    # would copy it whole for every path that is looked up.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last one wins
    listed = df.selectExpr(
        *cols, f"inline_outer(array(named_struct('_list', try_parse_json(concat('[', {_q(value_col)}, ',', xxhash64({_q(value_col)}), ']')))))")
    with_status = listed.selectExpr(*cols, "_list", f"inline_outer(array(named_struct('status', {status_sql(value_col)})))")
    return with_status.selectExpr(
        *cols, "status",
        f"CASE WHEN status = '{STATUS_OK}' THEN {field_sql('_list', POST_PATH)} END AS post")


def parse_responses(messages: DataFrame) -> DataFrame:
    """One status row per message: seq, ingest_ts, feed, status."""
    return classify(messages).select("seq", "ingest_ts", "feed", "status")


def drop_forbidden_literal(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop null bodies and bodies that are exactly the compact 403 text.

    The comparison is byte for byte, so the spaced 403 form passes on.
    """
    v = F.col(value_col)
    return messages.where(v.isNotNull() & (v != F.lit(FORBIDDEN_LITERAL)))


def _keep_statuses(messages: DataFrame, statuses) -> DataFrame:
    cols = messages.columns
    return classify(messages).where(F.col("status").isin(*statuses)).select(*cols)


def drop_malformed(messages: DataFrame) -> DataFrame:
    """Keep messages whose body parses as a JSON object."""
    return _keep_statuses(messages, (STATUS_OK, STATUS_API_ERROR, STATUS_NO_POST))


def drop_api_errors(messages: DataFrame) -> DataFrame:
    """Keep JSON objects that are not a 403 or 429 API error."""
    return _keep_statuses(messages, (STATUS_OK, STATUS_NO_POST))


def drop_postless(messages: DataFrame) -> DataFrame:
    """Keep only bodies that carry a post (status ok)."""
    return _keep_statuses(messages, (STATUS_OK,))


# The read post fields and how each is coerced.
FIELD_COERCIONS = (
    ("id", scalar_text_sql),
    ("title", scalar_text_sql),
    ("over_18", coerce_flag_sql),
    ("is_original_content", coerce_flag_sql),
    ("author", scalar_text_sql),
    ("domain", scalar_text_sql),
    ("created_utc", coerce_double_sql),
    ("subreddit_subscribers", coerce_bigint_sql),
)


def post_fields(df: DataFrame, keep, post_col: str = "post") -> DataFrame:
    """Project ``keep`` plus the id and the seven read fields of a post.

    Three small projections (look up, type, coerce) instead of one deep
    expression per field keep each generated method small enough for
    whole-stage code generation.
    """
    kept = [_q(c) for c in keep]
    looked_up = df.selectExpr(*kept, *[f"{field_sql(_q(post_col), '$.' + name)} AS _v_{name}"
                                       for name, _ in FIELD_COERCIONS])
    typed = looked_up.selectExpr(*kept, *[e for name, _ in FIELD_COERCIONS
                                          for e in (f"_v_{name}", f"{json_type_sql(f'_v_{name}')} AS _t_{name}")])
    return typed.selectExpr(*kept, *[f"{fn(f'_v_{name}', f'_t_{name}')} AS {name}"
                                     for name, fn in FIELD_COERCIONS])


def extract_posts(classified: DataFrame, keep=("seq", "ingest_ts", "feed")) -> DataFrame:
    """Typed post fields of every ok row (repeats included).

    ``classified`` is the output of :func:`classify`; ``keep`` names the
    message columns carried alongside the post fields.
    """
    return post_fields(classified.where(F.col("status") == STATUS_OK), keep)


def title_tokens(posts: DataFrame) -> DataFrame:
    """The title of each post split into words: seq, id, tokens."""
    return posts.select("seq", "id", tokenize("title").alias("tokens"))
