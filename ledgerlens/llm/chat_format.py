"""Chat formatting: turns with typed content parts as one training text.

All steps are Spark SQL expressions.  Each part of a turn is visited in order:
text parts are escaped and written out; image, audio and document parts become
placeholders, whose references and expanded token counts are recorded beside
the text.  Control strings begin with ``<|``.  Inside texts and roles every
backslash is doubled and ``<|`` is written ``<\\|``, so no text can imitate a
control string and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens that one unit of an attachment takes: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
LEARNED_ROLE = "assistant"

_OPEN, _TEXT, _CLOSE = "<|turn|>", "<|text|>", "<|end|>\\n"
PARTS = "array<struct<kind: string, text: string, ref: string, units: bigint>>"


def _escaped(text: str) -> str:
    return rf"replace(replace({text}, '\\', '\\\\'), '<|', '<\\|')"


def _restored(text: str) -> str:
    return rf"replace(replace({text}, '<\\|', '<|'), '\\\\', '\\')"


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns whose ``text`` column becomes their only part."""
    return turns.selectExpr("conv_id", "turn", "role", f"CAST(array(named_struct('kind', 'text', 'text', text, 'ref', NULL, 'units', NULL)) AS {PARTS}) AS parts")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: formatted text, loss_spans, attachments and attachment_tokens.

    ``turns`` has conv_id, turn, role and ``parts`` (see ``PARTS``); other
    columns are ignored.  Turns are ordered by turn, then role and content,
    nulls first; repeated rows are repeated turns.  Null roles, texts and part
    lists count as empty, and a kind without a token rate takes no tokens.
    ``loss_spans`` gives the first character (from 0) and length of each
    assistant content, as written; ``attachments`` lists kind, ref and tokens in order.
    """
    rate = "CASE p.kind " + " ".join(f"WHEN '{k}' THEN {n}" for k, n in UNIT_TOKENS.items()) + " ELSE 0 END"
    visited = turns.selectExpr(
        "conv_id", "turn", f"{_escaped('''coalesce(role, '')''')} AS role", f"coalesce(parts, CAST(array() AS {PARTS})) AS parts").selectExpr(
        "conv_id", "turn", "role",
        f"""array_join(transform(parts, p -> CASE WHEN p.kind = 'text' THEN {_escaped("coalesce(p.text, '')")}
              ELSE concat('<|part:', replace(coalesce(p.kind, ''), '|>', ''), '|>') END), '') AS content""",
        f"""transform(filter(parts, p -> NOT p.kind <=> 'text'),
              p -> named_struct('kind', p.kind, 'ref', p.ref, 'tokens', CAST(coalesce(p.units, 1) * {rate} AS BIGINT))) AS attached""")
    ordered = visited.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.expr("coalesce(turn, -9223372036854775808)").alias("turn"), "role", "content", "attached"))).alias("turns"))
    written = ordered.selectExpr(
        "conv_id", "turns",
        f"transform(turns, t -> concat('{_OPEN}', t.role, '{_TEXT}', t.content, '{_CLOSE}')) AS pieces")
    frame = f"length('{_OPEN}') + length(t.role) + length('{_TEXT}')"
    spans = f"""aggregate(turns, named_struct('at', 0L, 'spans', CAST(array() AS array<struct<first: bigint, length: bigint>>)),
        (a, t) -> named_struct('at', a.at + {frame} + length(t.content) + length('{_CLOSE}'),
                               'spans', CASE WHEN t.role = '{LEARNED_ROLE}' THEN
                                   concat(a.spans, array(named_struct('first', a.at + {frame}, 'length', CAST(length(t.content) AS BIGINT))))
                                   ELSE a.spans END), a -> a.spans)"""
    return written.selectExpr(
        "conv_id", "array_join(pieces, '') AS formatted", f"{spans} AS loss_spans", "flatten(turns.attached) AS attachments").selectExpr(
        "*", "aggregate(attachments, 0L, (s, a) -> s + a.tokens) AS attachment_tokens")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read ``formatted`` back: conv_id, turns (role, text) and loss_text, the unescaped text under the loss mask.

    Placeholders of attachments stay in the texts as written.
    """
    # the delimiter of split is a pattern
    turns = r"filter(split(formatted, '<\\|turn\\|>', -1), (t, i) -> i > 0)"
    role = r"split(t, '<\\|text\\|>', 2)[0]"
    text = r"regexp_replace(split(t, '<\\|text\\|>', 2)[1], '<\\|end\\|>\\n$', '')"
    loss = _restored("substring(formatted, CAST(s.first + 1 AS INT), CAST(s.length AS INT))")
    return formatted.selectExpr(
        "conv_id", f"transform({turns}, t -> named_struct('role', {_restored(role)}, 'text', {_restored(text)})) AS turns",
        f"array_join(transform(loss_spans, s -> {loss}), '') AS loss_text")
