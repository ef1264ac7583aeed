"""Conversations as prefix trees: turns that several conversations share are emitted once.

A tree is laid out depth first as one training sequence.  Each segment (a turn
in the chat template) carries the position id of its first character, which
counts only what lies above it in the tree, and the intervals of the sequence
that it may attend to: its ancestors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.llm.tables import checkpointed
from spamsift.sources.tables import read_table

#: A turn is START role MIDDLE text END.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of this and other templates, without their first character.
#: Inside a text a backslash goes after that character, so none of them appears there.
CONTROLS = r"\|[A-Za-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
_ESCAPE = rf"([<\[])(\\*)(?={CONTROLS})"
_UNESCAPE = rf"([<\[])(\\*)\\(?={CONTROLS})"
#: Characters of a sequence after which the next conversation begins a new one.
MOST_CHARS = 1 << 20
#: Conversations in one sequence, so that copies don't crowd into one.
MOST_CONVERSATIONS = 1 << 10
LAYOUT = ("conv_id long, turn_no int, sequence string, start long, size int, position long, fresh boolean, "
          "attends array<struct<start: long, end: long>>")


def escaped(text: str | Column) -> Column:
    """A text in which no control string appears; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), _ESCAPE, r"$1$2\\")


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(_UNESCAPE, r"\1\2", text)


def _laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lay out conversations that come in the order of their turns' hashes.

    Conversations that share turns are neighbours in that order, and visiting
    them so is a depth-first walk: each one leaves the path of the last where
    their turns part.
    """
    names = [part.split()[0] for part in re.split(r", (?![a-z]+: )", LAYOUT)]
    path: list[tuple] = []  # of the last conversation: hash, start, size, position
    end = members = 0
    sequence = None
    for batch in batches:
        rows = []
        for conv_id, hashes, sizes in zip(batch["conv_id"], batch["hashes"], batch["sizes"]):
            if end >= MOST_CHARS or members >= MOST_CONVERSATIONS or sequence is None:
                sequence = hashlib.sha256(f"{conv_id} {list(hashes)}".encode()).hexdigest()[:32]
                path, end, members = [], 0, 0
            members += 1
            shared = 0
            while shared < min(len(path), len(hashes)) and path[shared][0] == hashes[shared]:
                shared += 1
            del path[shared:]
            for turn_no, (own, size) in enumerate(zip(hashes.tolist(), sizes.tolist())):
                if turn_no >= shared:
                    path.append((own, end, size, path[-1][3] + path[-1][2] if path else 0))
                    end += size
            above: list[dict] = []
            for turn_no, (_, start, size, position) in enumerate(path):
                rows.append((None if pd.isna(conv_id) else int(conv_id), turn_no, sequence, start, size, position,
                             turn_no >= shared, [dict(a) for a in above]))
                if above and above[-1]["end"] == start:
                    above[-1]["end"] = start + size
                else:
                    above.append({"start": start, "end": start + size})
            if len(rows) > 5_000:
                yield pd.DataFrame(rows, columns=names, dtype=object)
                rows = []
        yield pd.DataFrame(rows, columns=names, dtype=object)


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Each row (conv_id, turn, role, text) as ``segment`` of the template, numbered by ``turn_no`` from 0.

    Rows count by turn; nulls come first, ties go by role and text, and
    repeated rows are turns of their own.  Null is a conversation of its own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    segment = F.concat(F.lit(START), escaped("role"), F.lit(MIDDLE), escaped("text"), F.lit(END))
    return turns.select("conv_id", (F.row_number().over(order) - 1).alias("turn_no"),
                        F.col("role").eqNullSafe("assistant").alias("in_loss"), segment.alias("segment"))


def packed(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge conversations into trees; returns (segments, layout).

    ``segments`` has each text of a sequence once, with its start, position id,
    attended intervals and whether it counts for the loss.  ``layout`` says for
    every turn of every conversation where its segment is.  Sequences end after
    ``MOST_CHARS`` characters, and the next repeats what it shares with the last.
    Only hashes and sizes are gathered by conversation, never texts.
    """
    turns = checkpointed(formatted_turns(turns))
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn_no", F.xxhash64("segment").alias("hash"), F.char_length("segment").alias("size")))).alias("path"))
    paths = paths.select("conv_id", F.col("path.hash").alias("hashes"), F.col("path.size").alias("sizes"))
    layout = checkpointed(paths.repartitionByRange("hashes", "conv_id").sortWithinPartitions("hashes", "conv_id")
                               .mapInPandas(_laid_out, LAYOUT))
    fresh = layout.where("fresh")
    same = fresh["conv_id"].eqNullSafe(turns["conv_id"]) & (fresh["turn_no"] == turns["turn_no"])
    segments = fresh.join(turns, same).select("sequence", "start", "position", "attends", "in_loss", "segment")
    return segments, layout


def read_back(segments: DataFrame, layout: DataFrame) -> DataFrame:
    """Every conversation's segments in order, taken from the shared ones: conv_id, turn_no, in_loss, segment."""
    return layout.select("conv_id", "turn_no", "sequence", "start").join(segments, ["sequence", "start"]).select(
        "conv_id", "turn_no", "in_loss", "segment")


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse segments that come by conversation and turn, and digest each conversation as it passes."""
    shape = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.S)
    names = [part.split()[0] for part in DIGESTS.split(", ")]
    now, sums = None, None

    def closed() -> tuple:
        return now[0], sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]

    for batch in batches:
        rows = []
        for conv_id, in_loss, segment in zip(batch["conv_id"], batch["in_loss"], batch["segment"]):
            own = (None if pd.isna(conv_id) else int(conv_id),)
            if own != now:
                if now:
                    rows.append(closed())
                now, sums = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = map(unescaped, shape.fullmatch(segment).groups())
            sums[0] += 1
            sums[1].update(f"{role}\n{text}\n".encode())
            if in_loss:
                sums[2] += len(text)
                sums[3].update(text.encode())
            sums[4] += len(segment)
        yield pd.DataFrame(rows, columns=names, dtype=object)
    if now:
        yield pd.DataFrame([closed()], columns=names, dtype=object)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack conversations, read them back from the packed segments and digest what was read."""
    segments, layout = packed(turns)
    return (read_back(segments, layout).repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
            .mapInPandas(_digested, DIGESTS))
