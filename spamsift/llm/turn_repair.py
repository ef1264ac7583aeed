"""Repair of conversation structure: the cheapest edits after which roles take turns.

A repaired conversation is empty, or a system turn or none followed by pairs of
a user and an assistant turn.  A Viterbi search reads the turns in order and
keeps the best way to each state.  The ways form a tree, and as soon as all that
are left share their beginning, that beginning is final and leaves memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamsift.llm.tables import same

#: What each edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
#: A state is the role initial of the last turn left, or nothing yet.  From it these initials may follow ...
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: ... these are written into a turn that gets another role or is inserted, and so many turns complete a conversation.
WRITTEN, MISSING = {"": "u", "s": "u", "u": "a", "a": "u"}, {"": 0, "s": 2, "u": 1, "a": 0}
ROLES = {"u": "user", "a": "assistant"}
#: (state, other): what edits that suit ``other`` cost at most above their price there, when applied from ``state``.
DETOURS = {("a", ""): DELETE, ("a", "s"): 0, ("a", "u"): INSERT, ("u", "a"): INSERT, ("u", "s"): INSERT, ("u", ""): INSERT + DELETE,
           ("s", "u"): INSERT, ("s", "a"): 2 * INSERT, ("s", ""): 2 * INSERT, ("", "s"): 0, ("", "a"): 0, ("", "u"): INSERT}
EDITS = ("conv_id long, edit string, cost int, fault string, turn long, found_role string, role string, text string")


def _choices(state: str, initial: str, fault: str | None) -> dict[str, tuple[int, str]]:
    """The cheapest edits of one turn for every state they lead to; of equally cheap ones the least in ASCII."""
    found: dict[str, tuple[int, str]] = {}
    for inserted in range(3):
        before, cost = "I" * inserted, INSERT * inserted
        options = [(state, cost + DELETE, "D")]
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED if fault else 0
            options.append((WRITTEN[state], cost + REROLE, "R"))
            if initial and initial in FOLLOWS[state]:
                options.append((initial, cost + KEEP, "K"))
        for target, price, edit in options:
            found[target] = min(found.get(target, (price, before + edit)), (price, before + edit))
        state = WRITTEN[state]
    return found


class _Way:
    """The edits of one turn, hanging from those of the turn before; ``onward`` holds the ways that need it."""

    __slots__ = ("before", "edits", "turn", "onward")

    def __init__(self, before: _Way | None, edits: str, turn: tuple | None):
        self.before, self.edits, self.turn, self.onward = before, edits, turn, []
        if before:
            before.onward.append(self)


class Repair:
    """Reads the turns of one conversation and yields (edit, cost, turn, initial of the role left) once they are certain.

    Turns are tuples that start with the found role and the fault.
    """

    _known: dict[tuple, dict[str, tuple[int, str]]] = {}

    def __init__(self):
        self.certain = _Way(None, "", None)
        self.state = ""
        #: By state: cost, rank and way.  Ranks order whole ways by their edits, so ties need no look back:
        #: ways end with the same turn, so where they differ they differ for good.
        self.best: dict[str, tuple[int, int, _Way]] = {"": (0, 0, self.certain)}

    def read(self, turn: tuple) -> Iterator[tuple]:
        initial, fault = turn[0][:1], turn[1]
        reached: dict[str, tuple[int, int, str, _Way]] = {}
        for state, (cost, rank, way) in self.best.items():
            key = (state, initial, fault)
            if key not in self._known:
                self._known[key] = _choices(*key)
            for target, (price, edits) in self._known[key].items():
                option = (cost + price, rank, edits, way)
                if target not in reached or option[:3] < reached[target][:3]:
                    reached[target] = option
        left = {state: option for state, option in reached.items()
                if not any(other[0] + DETOURS[another, state] < option[0] for another, other in reached.items() if another != state)}
        earlier = [way for _, _, way in self.best.values()]
        ordered = sorted(left.items(), key=lambda item: item[1][1:3])
        self.best = {state: (cost, rank, _Way(way, edits, turn)) for rank, (state, (cost, _, edits, way)) in enumerate(ordered)}
        for way in earlier:
            self._forget(way)
        yield from self._settled()

    def _forget(self, way: _Way) -> None:
        """Drop a way that nothing hangs from, and what was kept for it alone."""
        while not way.onward and way.before:
            way.before.onward.remove(way)
            way.before, way = None, way.before

    def _settled(self) -> Iterator[tuple]:
        """What all ways left have in common."""
        while len(self.certain.onward) == 1:
            self.certain = self.certain.onward[0]
            self.certain.before = None
            yield from self._told(self.certain.edits, self.certain.turn)

    def _told(self, edits: str, turn: tuple | None) -> Iterator[tuple]:
        for edit in edits:
            if edit == "I":
                self.state = WRITTEN[self.state]
                yield edit, INSERT, None, self.state
            elif edit == "D":
                yield edit, DELETE, turn, ""
            else:
                self.state = WRITTEN[self.state] if edit == "R" else turn[0][:1]
                yield edit, (REROLE if edit == "R" else KEEP) + (TRUNCATED if turn[1] else 0), turn, self.state

    def finish(self) -> Iterator[tuple]:
        """The edits still open: the best way, completed by inserted turns."""
        ends = [(cost + INSERT * MISSING[state], rank, state) for state, (cost, rank, _) in self.best.items()]
        state = min(ends)[2]
        for other, (_, _, way) in self.best.items():
            if other != state:
                self._forget(way)
        yield from self._settled()
        yield from self._told("I" * MISSING[state], None)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations whose turns come in order, one after another."""
    names = [part.split()[0] for part in EDITS.split(", ")]
    repair, now = None, None

    def told(edits: Iterator[tuple]) -> Iterator[tuple]:
        for edit, cost, turn, left in edits:
            found, fault, number, text = turn or (None, None, None, "")
            role = None if edit == "D" else found if edit == "K" else ROLES[left]
            yield now[0], edit, cost, fault, number, found, role, None if edit == "D" else text

    for batch in batches:
        rows: list[tuple] = []
        for conv_id, number, role, text, fault in zip(*[batch[c] for c in ("conv_id", "turn", "role", "text", "fault")]):
            own = (None if pd.isna(conv_id) else int(conv_id),)
            if own != now:
                if repair:
                    rows.extend(told(repair.finish()))
                repair, now = Repair(), own
            rows.extend(told(repair.read((role, fault, None if pd.isna(number) else int(number), text))))
        yield pd.DataFrame(rows, columns=names, dtype=object)
    if repair:
        yield pd.DataFrame(list(told(repair.finish())), columns=names, dtype=object)


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) in order inside each partition, with the first ``fault`` that each has.

    Faults are ``blank`` (only white space), ``duplicate`` (role and text came
    earlier in the conversation) and ``truncated`` (no full stop, exclamation or
    question mark at the end).  Nulls in role and text count as one blank, null
    turns come first, and turns with one number go by role and text.
    """
    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated"))
    return (filled.repartition("conv_id").withColumn("copy", F.row_number().over(alike)).withColumn("fault", fault)
                  .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))


def repaired(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, one row per edit and in order inside each partition.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert an empty turn);
    ``role`` and ``text`` are what is left, null for deleted turns.  Of equally
    cheap repairs the one whose edits are least in ASCII is taken.  A
    conversation passes through one task turn by turn; only turns whose edits
    are not certain yet stay in memory.  Other columns are not read.
    """
    return with_faults(turns).mapInPandas(_edits, EDITS)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _reported(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up edits that come conversation by conversation."""
    names = [part.split()[0] for part in REPORT.split(", ")]
    now, known = None, {}

    def closed() -> tuple:
        span = known["high"] - known["low"] + 1 - known["turns"] if known["turns"] else 0
        return (now[0], span, *[known[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                "".join(known["audit"]), known["digest"].hexdigest())

    for batch in batches:
        rows = []
        for conv_id, edit, cost, fault, turn, found, role, text in zip(*[batch[c] for c in batch.columns]):
            own = (None if pd.isna(conv_id) else int(conv_id),)
            if own != now:
                if now:
                    rows.append(closed())
                now, known = own, dict(blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit=[], digest=hashlib.sha256(),
                                       turns=0, low=None, high=None, before=None, joint="")
            known["cost"] += cost
            known["audit"].append(edit)
            if fault:
                known[fault] += 1
            if found is not None:
                if known["before"] is not None and known["before"] + found[:1] not in ("su", "ua", "au"):
                    known["illegal"] += 1
                known["before"] = found[:1]
            if not pd.isna(turn) and turn != known["high"]:
                known["turns"] += 1
                known["low"], known["high"] = turn if known["low"] is None else known["low"], turn
            if role is not None:
                known["digest"].update(f"{known['joint']}{role}:{text}".encode())
                known["joint"] = "\n"
        yield pd.DataFrame(rows, columns=names, dtype=object)
    if now:
        yield pd.DataFrame([closed()], columns=names, dtype=object)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired: one row per distinct conv_id in ``conversations``.

    ``gaps`` counts turn numbers that are missing, ``illegal`` neighbours whose
    roles must not follow each other; ``audit`` has the edits' letters, and the
    digest covers the repaired ``role:text`` lines.  A conversation of which
    ``turns`` has no rows gets zeros and an empty audit.
    """
    report = with_faults(turns).mapInPandas(lambda batches: _reported(_edits(batches)), REPORT)
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    empty = {c: F.lit(0) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    empty |= {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return ids.join(report, same(ids, report, ["conv_id"]), "left").select(
        ids["conv_id"], *[F.coalesce(report[c], value).alias(c) for c, value in empty.items()])
