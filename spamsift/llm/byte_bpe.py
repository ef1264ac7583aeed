"""Byte-level BPE encoding and decoding of whole texts.

The merges are run as a finite-state transducer that reads a piece byte by byte
and emits a token as soon as no continuation can change it.

A BPE segmentation is valid exactly if each two neighbouring tokens are what
BPE makes of their joined bytes.  So the nondeterministic machine has
configurations (last token, bytes read since), and a token may follow another
only if that pair is valid.  Its subset construction is done lazily: a
deterministic state is the set of live configurations with the tokens each of
them still holds back, and a transition is worked out when a text first needs
it.  Lookahead is bounded by the longest token.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.sources.tables import read_table

#: How texts are cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text is cut into stretches of about so many characters, so that memory doesn't follow its length.
STRETCH = 1 << 18
#: Bytes of a piece after which certain tokens are put out.
LOOK = 1 << 12
LIVE, NEVER = -1, 1 << 60


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class Transducer:
    """Encodes pieces to token ids; states and their transitions are made on demand.

    A state is the set of live configurations.  Of the last token a
    configuration keeps only what can still decide a merge across its right
    end, so that most tokens look alike and texts soon meet known states.
    A transition says which token ends at the byte it reads.
    ``most_states`` bounds the memory: beyond it the machine is forgotten and
    grows again from the texts that follow, which changes no result.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 120_000):
        self.ranks, self.most_states = ranks, most_states
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.soonest: dict[bytes, int] = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if token[i:] in ranks and rank < self.soonest.get(token[:i], NEVER):
                    self.soonest[token[:i]] = rank
        self.lefts: dict[bytes, list] = {}
        self.rights: dict[bytes, tuple] = {}
        self.prefixes = self._prefixes()
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.configurations: list[tuple] = []
        self.moves: dict[int, tuple[list[int], int | None]] = {}
        self.states: dict[frozenset, dict] = {}
        self.start = self._state(frozenset({self._number((), b"")}))

    def _number(self, right: tuple, since: bytes) -> int:
        """The number of a configuration: right end of the last token, bytes since."""
        number = self.numbers.setdefault((right, since), len(self.configurations))
        if number == len(self.configurations):
            self.configurations.append((right, since))
        return number

    def _build(self, token: bytes) -> None:
        """Note the parts that stand at a token's left and right end while BPE builds it.

        Each comes with the rank of the merge that takes it up.  Merges run in
        the order of their ranks, since a token ranks after its parts.  At the
        right end only parts count that some merge could take up before that.
        """
        parts = [token[i:i + 1] for i in range(len(token))]
        left, right = [], []
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                raise ValueError(f"the merges never build the token {token!r}")
            if i == 0:
                left.append((parts[0], rank))
            if i == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        self.lefts[token] = [*left, (token, NEVER)]
        self.rights[token] = tuple((part, taken) for part, taken in [*right, (token, NEVER)]
                                   if self.soonest.get(part, NEVER) < taken)

    def _prefixes(self) -> dict[bytes, dict[bytes, int]]:
        """All beginnings of tokens, each with the left parts that every token so begun has for a while.

        The value is the rank up to which the part surely stands there.
        """
        found: dict[bytes, dict[bytes, int]] = {}
        for token in self.ranks:
            self._build(token)
            parts = dict(self.lefts[token])
            for i in range(1, len(token) + 1):
                if (known := found.get(token[:i])) is None:
                    found[token[:i]] = parts
                elif known is not parts:
                    found[token[:i]] = {q: min(taken, parts[q]) for q, taken in known.items() if q in parts}
        return found

    def _free(self, right: tuple, parts) -> bool:
        """Whether no merge across the border of two tokens comes before those inside them.

        Of merges with one rank the leftmost comes first, so one inside the
        left token wins a tie and one inside the right token loses it.
        """
        return not any((across := self.ranks.get(a + b, NEVER)) < taken_a and across <= taken_b
                       for a, taken_a in right for b, taken_b in parts if a + b in self.ranks)

    def _state(self, live: frozenset) -> dict:
        """The state in which these configurations are live."""
        if live not in self.states:
            self.states[live] = {LIVE: live}
        return self.states[live]

    def _reaching(self, right: tuple, since: bytes) -> tuple:
        """The parts of a right end that a merge could still join to a token begun with ``since``."""
        return tuple((part, taken) for part, taken in right if part + since in self.prefixes or any(
            self.ranks.get(part + since[:i], NEVER) < taken for i in range(1, len(since))))

    def _move(self, number: int, byte: int) -> tuple[list[int], int | None]:
        """Where one configuration leads with one more byte, and the token that may end there."""
        right, since = self.configurations[number]
        since += bytes((byte,))
        after, token = [], None
        if since in self.prefixes:
            if self._free(right, self.prefixes[since].items()):
                after.append(self._number(self._reaching(right, since), since))
            if since in self.ranks and self._free(right, self.lefts[since]):
                after.append(self._number(self.rights[since], b""))
                token = self.ranks[since]
        self.moves[number << 8 | byte] = after, token
        return after, token

    def _step(self, state: dict, byte: int) -> tuple[dict, int]:
        """Work out and keep one transition: the next state and the token that ends here."""
        live: list[int] = []
        ends = None
        for number in state[LIVE]:
            after, token = self.moves.get(number << 8 | byte) or self._move(number, byte)
            live += after
            if token is not None:
                ends = token
        state[byte] = step = self._state(frozenset(live)), ends
        return step

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece.

        Tokens before the earliest live configuration are certain; in a long
        piece they are put out on the way.
        """
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.states) > self.most_states:
            self._forget()
        ids: list[int] = []
        state, ends = self.start, []
        for start in range(0, len(piece), LOOK):
            for byte in piece[start:start + LOOK]:
                state, token = state.get(byte) or self._step(state, byte)
                ends.append(token)
            waits = max(len(self.configurations[i][1]) for i in state[LIVE]) if start + LOOK < len(piece) else 0
            ids += self._back(ends, len(ends) - waits)
            del ends[:len(ends) - waits]
        return ids

    def _back(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to a border, found from the token that ends there."""
        ids = []
        while at > 0:
            ids.append(ends[at - 1])
            at -= self.sizes[ends[at - 1]]
        return ids[::-1]


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """Cut a text before single spaces, where no match of the split pattern can reach across."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


_CUT = regex.compile(r"\S(?= \S)")


def _class(name: str) -> str:
    """The ranges of a Unicode class up to U+FFFF, for the inside of a character class."""
    return "".join(f"\\u{m.start() + (m.start() >= 0xD800) * 0x800:04x}-\\u{m.end() - 1 + (m.end() > 0xD800) * 0x800:04x}"
                   for m in regex.finditer(rf"{name}+", _PLANE))


_PLANE = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000))))


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Finds all matches of ``pattern``.

    The standard library matches faster, but it knows no Unicode classes.  They
    are spelled out for it up to U+FFFF; texts with later characters take the
    other way.
    """
    plain = pattern
    for name in (r"\p{L}", r"\p{N}", r"\s", r"\S"):
        inside = _class(name)
        plain = re.sub(rf"(\[[^\]]*){re.escape(name)}", lambda m: m[1] + inside, plain) if name != r"\S" else plain
        while (again := re.sub(rf"(\[\^?[^\]]*){re.escape(name)}", lambda m: m[1] + inside, plain)) != plain:
            plain = again
        plain = plain.replace(name, f"[{inside}]")
    fast, full, later = re.compile(plain).findall, regex.compile(pattern).findall, re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: full(text) if later(text) else fast(text)


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, most_pieces: int = 150_000):
        self.transducer = Transducer(ranks)
        self.pieces = splitter(pattern)
        self.tokens = {i: token for token, i in ranks.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.most_pieces = most_pieces

    def _packed(self, piece: str) -> bytes:
        """Packed ids of a piece; of the short ones, those met lately are kept in two generations."""
        packed = self.known.get(piece) or self.earlier.get(piece)
        if not packed:
            packed = b"".join([self.packed[i] for i in self.transducer.encode(piece.encode())])
        if len(piece) <= 64:
            if len(self.known) >= self.most_pieces:
                self.known, self.earlier = {}, self.known
            self.known[piece] = packed
        return packed

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Little-endian 32-bit ids of a text, stretch by stretch; null counts as empty."""
        for part in stretches(text or ""):
            known = self.known.get
            yield b"".join([known(piece) or self._packed(piece) for piece in self.pieces(part)])

    def decode(self, packed: Iterable[bytes]) -> Iterator[str]:
        """The text of packed ids as a stream; a character split between tokens waits for its rest."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in packed:
            yield reader.decode(b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        yield reader.decode(b"", final=True)


DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def _codecs(vocabulary: str) -> Callable[[], Codec]:
    """One codec per Python worker for the rank file at ``vocabulary``.

    The caller reads the file (under 1 MB), so executors need no access to it.
    """
    with open(vocabulary, "rb") as file:
        data = file.read()
    name = hashlib.sha256(data).hexdigest()

    def codec() -> Codec:
        if name not in _READY:
            _READY[name] = Codec(parse_ranks(data))
        return _READY[name]

    return codec


_READY: dict[str, Codec] = {}
TEXTS_AT_ONCE = 250


def with_tokens(df: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array of integers; null counts as empty.

    Ids leave a worker ``TEXTS_AT_ONCE`` texts at a time, so it never holds those of a whole batch.
    """
    codec = _codecs(vocabulary)

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for start in range(0, max(len(texts), 1), TEXTS_AT_ONCE):
                part = texts.iloc[start:start + TEXTS_AT_ONCE]
                yield pd.Series([np.frombuffer(b"".join(codec().encode(t)), "<i4") for t in part], dtype=object)

    return df.withColumn(into, encoded(df[text]))


def with_text(df: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """Add the text that an array of token ids stands for; null counts as no ids."""
    codec = _codecs(vocabulary)

    @F.pandas_udf("string")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series(["".join(codec().decode([np.asarray(() if a is None else a, "<u4").tobytes()]))
                          for a in arrays], dtype=object)

    return df.withColumn(into, decoded(df[ids]))


def round_trip(df: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Encode and decode each whole text as a stream; add a struct of ``DIGESTS``.

    The digests cover the ids as little-endian unsigned 32-bit integers and the
    UTF-8 bytes of the decoded text.  Every row stays; null counts as empty.
    """
    codec = _codecs(vocabulary)

    def digests(value: str | None) -> tuple[int, str, str]:
        ids, back, size = hashlib.sha256(), hashlib.sha256(), 0

        def passing() -> Iterator[bytes]:
            nonlocal size
            for packed in codec().encode(value):
                ids.update(packed)
                size += len(packed)
                yield packed

        for part in codec().decode(passing()):
            back.update(part.encode())
        return size // 4, ids.hexdigest(), back.hexdigest()

    @F.pandas_udf(DIGESTS)
    def digested(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(digests, texts), columns=["n_tokens", "ids_sha256", "decoded_sha256"],
                            dtype=object)

    return df.withColumn(into, digested(df[text]))


def default_vocabulary() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, default_vocabulary()).select("doc_id", "tokens.*")
