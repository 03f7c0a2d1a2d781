"""Repair the structure of logged conversations with a generalised LR parser.

A well-formed conversation is empty, or pairs of a user and an assistant turn
after at most one system turn.  Logs break this: turns are lost, sent twice,
cut off, empty or given the wrong role.  The parser reads a conversation from
its last turn to its first and follows all edits at once on a stack of its own
each: keep, delete or rerole a turn, or insert an empty one.  Stacks that are
equal after a turn merge into the one of the smallest (cost, audit), where the
audit has a letter for each edit.  Reading backwards makes that choice final:
what is put in front of two audits later leaves their order as it is.

One conversation may hold a large part of all turns.  They are ordered by a
range partitioning, which splits it, and kept in blocks; the parser gets one
letter per turn, never the texts.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sources.sinks import stored

RULES = (("au", "P"), ("PP", "P"), ("Ps", "C"))
"""Reductions, in reading order: a pair, pairs in a row, and pairs after a system turn."""
STACKS = ("", "a", "P", "Pa", "C")
ACCEPTED = ("", "P", "C")

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
"""Costs of the edits, and of a cut-off turn that stays."""

BLOCK_TURNS = 4096

FAULTS = r"""CASE WHEN NOT text RLIKE '[^\\x20\\x09-\\x0D]' THEN 'blank'
    WHEN row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1 THEN 'duplicate'
    WHEN NOT text RLIKE '[.!?][\\x20\\x09-\\x0D]*\\z' THEN 'truncated' END"""

CODE = """translate(CASE WHEN left(role, 1) IN ('s', 'u', 'a') THEN left(role, 1) ELSE 'x' END,
    'suax', CASE fault WHEN 'truncated' THEN 'SUAX' WHEN 'blank' THEN '0123' WHEN 'duplicate' THEN '0123' ELSE 'suax' END)"""
"""A turn for the parser: its role's initial, in upper case if it is cut off, as a digit if it has to go."""

#: What a script does with a turn, after the turns that it inserts before it (U, A).
EDITED = """concat(
    transform(filter(split(step, ''), c -> c IN ('U', 'A')), c -> struct(if(c = 'U', 'user', 'assistant') AS role, '' AS text)),
    CASE right(step, 1) WHEN 'K' THEN array(struct(row.role AS role, row.text AS text))
        WHEN 'u' THEN array(struct('user' AS role, row.text AS text))
        WHEN 'a' THEN array(struct('assistant' AS role, row.text AS text))
        ELSE array() END)"""


def _after(stack: str, role: str) -> str | None:
    """The stack after one more turn, or None if no conversation goes on like that."""
    stack += role
    for body, head in RULES:
        if stack.endswith(body):
            stack = stack.removesuffix(body) + head
    return stack if stack in STACKS else None


PARSE_TABLE = {(stack, role): _after(stack, role) for stack in STACKS for role in "suax"}

def _with_inserts(tops: dict[str, tuple]) -> dict[str, tuple]:
    """Also try to put user and assistant turns before what has been read."""
    open_ = list(tops)
    while open_:
        stack = open_.pop()
        cost, audit, rank, steps, origin = tops[stack]
        for role in "ua":
            longer = PARSE_TABLE[stack, role]
            way = (cost + INSERT, "I" + audit, rank, role.upper() + steps, origin)
            if longer is not None and (longer not in tops or way[:3] < tops[longer][:3]):
                tops[longer] = way
                open_.append(longer)
    return tops


def cheapest_repair(codes: str) -> tuple[int, list[str]]:
    """Cost of the cheapest repair, and its steps: one per turn, and one for turns inserted at the end.

    A step ends with what happens to the turn: K keeps it, D deletes it, u and
    a make it a user or assistant turn.  U and A before that insert turns.
    Of equally cheap repairs, that with the smallest audit counts.
    """
    tops = _with_inserts({"": (0, "", 0, "", None)})
    history = [tops]
    for code in reversed(codes):
        ranks = {stack: i for i, stack in enumerate(sorted(tops, key=lambda s: tops[s][1:3]))}
        role = "suax"[int(code)] if code.isdigit() else code.lower()
        left = TRUNCATED if code.isupper() else 0
        ways = []
        for stack, (cost, *_) in tops.items():
            ways.append((stack, (cost + DELETE, "D", ranks[stack], "D", stack)))
            if not code.isdigit():
                ways.append((PARSE_TABLE[stack, role], (cost + left, "K", ranks[stack], "K", stack)))
                ways += [(PARSE_TABLE[stack, new], (cost + left + REROLE, "R", ranks[stack], new, stack)) for new in "ua"]
        tops = {}
        for stack, way in ways:
            if stack is not None and (stack not in tops or way[:3] < tops[stack][:3]):
                tops[stack] = way
        tops = _with_inserts(tops)
        history.append(tops)
    stack = min((s for s in ACCEPTED if s in tops), key=lambda s: tops[s][:3])
    cost, steps = tops[stack][0], []
    for tops in reversed(history):
        steps.append(tops[stack][3])
        stack = tops[stack][4]
    return cost, steps


def _plans(batches):
    for batch in batches:
        plans = []
        for conv_id, blocks in zip(batch["conv_id"].to_pylist(), batch["blocks"].to_pylist(), strict=True):
            codes = "".join(b["codes"] for b in blocks)
            roles = codes.lower().translate(str.maketrans("0123", "suax"))
            cost, steps = cheapest_repair(codes)
            scripts, at = [], 0
            for b in blocks:
                scripts.append({"block": b["block"], "steps": steps[at:at + len(b["codes"])]})
                at += len(b["codes"])
            scripts[-1]["steps"] += filter(None, steps[at:])
            plans.append({"conv_id": conv_id, "cost": cost, "scripts": scripts,
                          "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
                          "audit": "".join(steps).translate(str.maketrans("uaUA", "RRII"))})
        yield pa.RecordBatch.from_pylist(plans, pa.schema([
            batch.schema.field("conv_id"), ("cost", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()),
            ("scripts", pa.list_(pa.struct([("block", pa.int64()), ("steps", pa.list_(pa.string()))])))]))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on all conversations in ``turns`` (conv_id, turn, role, text), and their repaired turns.

    Reports: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated turns (each turn counts for the
    first of these that holds), illegal neighbours, cost and audit (a letter
    per edit: Keep, Rerole, Delete, Insert).  Repaired turns: conv_id, place
    (sorts the turns of a conversation), role, text.

    Turns are taken in order of turn (nulls first), role and text.  A null
    role or text counts as one space, so such a text is blank and such a role
    has to change.  Rows with a null conv_id form one conversation.  Other
    columns are ignored.
    """
    rows = turns.selectExpr("conv_id", "turn", "coalesce(role, ' ') AS role", "coalesce(text, ' ') AS text")
    order = ["conv_id", "turn", "role", "text", F.expr("fault <=> 'duplicate'")]
    ordered = rows.selectExpr("*", f"{FAULTS} AS fault").repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(ordered.selectExpr("*", f"{CODE} AS code", "monotonically_increasing_id() AS at"), "turns")

    blocks = numbered.groupBy("conv_id", F.expr(f"at DIV {BLOCK_TURNS}")).agg(
        F.min("at").alias("block"), F.expr("sort_array(collect_list(struct(at, role, text, code)))").alias("rows"))
    codes = numbered.groupBy("conv_id", F.expr(f"at DIV {BLOCK_TURNS}")).agg(
        F.min("at").alias("block"), F.expr("array_join(sort_array(collect_list(struct(at, code))).code, '')").alias("codes"))
    kind = dict(numbered.dtypes)["conv_id"]
    plans = stored(codes.groupBy("conv_id").agg(F.expr("sort_array(collect_list(struct(block, codes)))").alias("blocks")).mapInArrow(
        _plans, f"conv_id {kind}, cost long, illegal long, audit string, scripts array<struct<block: long, steps: array<string>>>"),
        "repair-plans")

    counts = numbered.groupBy(F.col("conv_id").alias("id")).agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0)").alias("gaps"),
        *[F.expr(f"count_if(fault = '{fault}')").alias(fault) for fault in ("blank", "duplicate", "truncated")])
    reports = plans.join(counts, F.expr("conv_id <=> id")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    steps = plans.selectExpr("inline(scripts)")
    repaired = (blocks.join(steps, "block")
                .selectExpr("conv_id", "block", "posexplode(arrays_zip(rows, steps)) AS (row_no, both)")
                .selectExpr("conv_id", "block", "row_no", "both.rows AS row", "both.steps AS step")
                .selectExpr("conv_id", "block", "row_no", f"posexplode({EDITED}) AS (part, turn)")
                .selectExpr("conv_id", "struct(block, row_no, part) AS place", "turn.role", "turn.text"))
    return reports, repaired
