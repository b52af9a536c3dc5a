"""Conversations rebuilt from messages that quote each other.

A line's quote level is the number of ``>`` before it. What a message quotes is
itself a message, one level up, so both are described alike: by a hash of the
whole body with its own quotes, of the own text alone, and of each own paragraph.
A quote is joined to the earliest message with the same whole body, else the
same own text, else the same paragraph; the most complete match is the parent.
If no such message is known, what the quote itself quotes is looked up, and so on.
Each hash leads to one message, so a phrase that everyone writes makes no pairs.

Following parents gives conversations; their messages keep only their own text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed
from marquee.llm.revisits import latest_earlier
from marquee.operators.ranking import global_rank

_LEVEL = re.compile(r"^(?:[ \t]*>)+[ \t]?")
#: The line that introduces a quote: "On Monday, Ann wrote:".
_INTRODUCTION = re.compile(r"^.*\b(?:wrote|schrieb|écrit|escribió)\s?:\s*$")


def split_quotes(text: str) -> tuple[str, str]:
    """A message's own text, and what it quotes with one quote level less."""
    own: list[str] = []
    quoted: list[str] = []
    for line in text.splitlines():
        if _LEVEL.match(line):
            if own and _INTRODUCTION.match(own[-1]):
                own.pop()
            quoted.append(re.sub(r"^[ \t]*>[ ]?", "", line, count=1))
        else:
            own.append(line)
    return "\n".join(own).strip(), "\n".join(quoted).strip()


def _key(text: str) -> int:
    return int.from_bytes(blake2b(" ".join(text.lower().split()).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def passages(text: str) -> list[tuple[int, int]]:
    """Hashes of a message by how much they cover: 0 the whole body, 1 the own text, 2 a paragraph of it."""
    own, quoted = split_quotes(text)
    if not own:
        return []
    paragraphs = [p for p in re.split(r"\n\s*\n", own) if p.strip()]
    below = "\n".join(f"{line.count('>', 0, len(_LEVEL.match(line)[0]) if _LEVEL.match(line) else 0)} {_LEVEL.sub('', line)}" for line in quoted.splitlines() if line.strip(" >\t"))
    return [(0, _key(f"{own}\n{below}")), (1, _key(own)), *((2, k) for k in sorted({_key(p) for p in paragraphs}))]


def _level(line: str) -> int:
    found = _LEVEL.match(line)
    return line.count(">", 0, found.end()) if found else 0


def quoted_passages(text: str) -> list[tuple[int, int, int]]:
    """The passages of everything a message quotes, each after its quote level."""
    found = []
    level, rest = 1, split_quotes(text)[1]
    while True:
        lines = rest.splitlines()
        levels = [_level(line) for line in lines]
        skipped = min((n for n, line in zip(levels, lines) if line.strip(" >\t")), default=None)
        if skipped is None:
            return found
        if skipped:
            # Levels without words are left out in one step.
            marks = re.compile(r"(?:[ \t]*+>[ ]?+){%d}" % skipped)
            rest = "\n".join(marks.sub("", line, count=1) if n >= skipped else "" for n, line in zip(levels, lines))
            level += skipped
        found += [(level, part, key) for part, key in passages(rest)]
        level, rest = level + 1, split_quotes(rest)[1]


def _described(messages: DataFrame) -> DataFrame:
    """``row``, ``own``, and the ``said`` and ``quoted`` passages of every message."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, key = ("part", pa.int32()), ("key", pa.int64())
        passage, quote = pa.list_(pa.struct([part, key])), pa.list_(pa.struct([("level", pa.int32()), part, key]))
        for batch in batches:
            own, said, quoted = [], [], []
            for text in batch.column(1).to_pylist():
                own.append(split_quotes(text or "")[0])
                said.append([{"part": p, "key": k} for p, k in passages(text or "")])
                quoted.append([{"level": n, "part": p, "key": k} for n, p, k in quoted_passages(text or "")])
            yield pa.record_batch([batch.column(0), pa.array(own, pa.string()), pa.array(said, passage), pa.array(quoted, quote)], names=["row", "own", "said", "quoted"])

    schema = "row bigint, own string, said array<struct<part:int,key:bigint>>, quoted array<struct<level:int,part:int,key:bigint>>"
    return messages.select("row", "text").mapInArrow(run, schema)


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", sent_col: str = "sent") -> DataFrame:
    """One row per message: identifier, ``parent_id``, ``conversation_id``, ``depth``, ``position`` and ``text`` without quotes.

    ``conversation_id`` is the identifier of the message that began it;
    ``position`` counts from 1 by depth, then time. A message that quotes nothing
    known begins a conversation. Where several earlier messages say what is quoted,
    the latest one is meant. A null text is empty; null times come first.
    A repeated row is a message of its own, with the same parent.
    """
    rows = checkpointed(
        messages.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(sent_col).alias("sent")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    described = checkpointed(_described(rows).join(rows.select("row", "id", "sent"), "row"))
    quotes = described.select("row", "sent", F.explode("quoted").alias("q")).select("row", "sent", "q.*")
    said = described.select("row", "sent", F.explode("said").alias("s")).select("row", "sent", "s.*")
    passage = F.struct("part", "key").alias("key")
    # What a message says comes after what it quotes, so that it never answers itself.
    events = quotes.select(passage, F.col("sent").alias("at"), (F.col("row") * 2).alias("row"), "level", "part").unionByName(
        said.select(passage, F.col("sent").alias("at"), (F.col("row") * 2 + 1).alias("row"), F.struct("row").alias("full")), allowMissingColumns=True
    )
    found = latest_earlier(events).where("full is null and source is not null").withColumn("row", F.shiftright("row", 1))
    parents = found.groupBy("row").agg(F.min(F.struct("level", "part", F.col("source.row").alias("parent"))).alias("best"))

    # Each round doubles how far a message looks up; links go to earlier messages only, so there is no circle.
    # Messages that have reached the top take no further part but as steps for others.
    up = checkpointed(parents.select("row", F.col("best.parent").alias("top"), F.lit(1).alias("depth"), F.lit(True).alias("moved")))
    while True:
        above = up.select(F.col("row").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        further = up.where("moved").join(above, "top", "left")
        further = further.select("row", F.coalesce("_top", "top").alias("top"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.col("_top").isNotNull().alias("moved"))
        up = checkpointed(up.where("not moved").unionByName(further))
        if up.where("moved").isEmpty():
            break
    up = up.drop("moved")

    names = described.select(F.col("row").alias("_row"), F.col("id").alias("_id"))
    linked = described.select("row", "id", "sent", "own").join(parents.select("row", "best.parent"), "row", "left").join(up, "row", "left")
    linked = linked.join(names.toDF("parent", "parent_id"), "parent", "left").withColumn("top", F.coalesce("top", "row"))
    linked = linked.join(names.toDF("top", "conversation_id"), "top").withColumn("depth", F.coalesce("depth", F.lit(0)))
    ranked = global_rank(linked, [F.col("depth"), F.col("sent"), F.col("row")], "position", group_cols=["top"])
    return ranked.select(F.col("id").alias(id_col), "parent_id", "conversation_id", "depth", "position", F.col("own").alias("text"))
