"""Byte-pair encoding by the last token of every prefix, and decoding.

Each beginning of a byte string has exactly one encoding, and so one last
token.  With those of all shorter beginnings known, the last token of the next
one is found among the tokens that end there: it is the one that may follow the
last token of what precedes it.  Following last tokens back from the end gives
the encoding in time linear in the length, also for a million equal bytes.

The table also makes changes cheap.  Bytes appended at the end leave every
earlier entry as it is.  After an edit, entries are worked out anew from the edit
on, only until as many in a row as the longest token has bytes are what they
were: the rest depends on nothing else.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary cuts a text; each piece is encoded by itself.
PIECE = regex.compile(r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A text is always cut before a single space between two other characters.
_CUT = regex.compile(r"\S(?= \S)")
_SLICE = 1 << 20
#: Pieces and pairs of tokens whose outcome a worker keeps at hand, some 100 MB in all.
_HELD_PIECES = 400_000
_HELD_PAIRS = 500_000


class Vocabulary:
    """Tokens by rank, and which of them may stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self._halves: dict[int, tuple[int, int] | None] = {}
        #: Pair of tokens, as left * 2^32 + right -> whether they may stand side by side.
        self.follows: dict[int, bool] = {}
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 1:
                lengths.setdefault(token[-3:], set()).add(len(token))
        #: Last three bytes (two, where no token has more) -> lengths of the tokens that end so, longest first.
        self.endings = {end: (*sorted(found | ({2} if end[-2:] in ranks else set()), reverse=True), 1)
                        for end, found in lengths.items()}

    @classmethod
    def parse(cls, lines: bytes) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for one that no merge makes."""
        found = self._halves.get(token, ())
        if found == ():
            parts = self._merge_below(self.tokens[token], token)
            found = self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return found

    def is_made(self, token: int) -> bool:
        """Whether merging the bytes of ``token`` gives that token."""
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def _merge_below(self, body: bytes, limit: int) -> list[int]:
        """``body`` merged pair by pair, lowest rank first, by ranks below ``limit`` alone."""
        parts = [body[i:i + 1] for i in range(len(body))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the text of ``left`` and ``right`` together is encoded as just these two.

        It is unless, at some moment of their making, the parts that touch would have
        merged first.  So their merges are undone, latest first.
        """
        if len(self.follows) > _HELD_PAIRS:
            self.follows.clear()
        known = self.follows[left << 32 | right] = self.is_made(right) and self._apart(left, right)
        return known

    def _apart(self, left: int, right: int) -> bool:
        undone = None  # rank of the merge undone last; equal ranks merge from the left
        inclusive = False
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and (undone is None or across < undone or (inclusive and across == undone)):
                return False
            left_halves = self.halves(left) if len(self.tokens[left]) > 1 else None
            right_halves = self.halves(right) if len(self.tokens[right]) > 1 else None
            if left_halves is None and right_halves is None:
                return True
            if right_halves is None or (left_halves is not None and left > right):
                undone, inclusive, left = left, False, left_halves[1]
            else:
                undone, inclusive, right = right, True, right_halves[0]


class PrefixTable:
    """The last token of every prefix of a byte string, kept while the string changes."""

    def __init__(self, vocabulary: Vocabulary, body: bytes = b""):
        self._vocabulary, self._body, self._last = vocabulary, b"", [-1]
        self.append(body)

    def _entries(self, start: int) -> Iterator[int]:
        """Add the entries after the first ``start`` bytes, one by one; yields the length each is for."""
        vocabulary, body, last = self._vocabulary, self._body, self._last
        rank, endings, follows = vocabulary.ranks.get, vocabulary.endings, vocabulary.follows
        for end in range(start + 1, len(body) + 1):
            lengths = endings.get(body[max(0, end - 3):end]) or endings.get(body[max(0, end - 2):end]) or (1,)
            for length in lengths:
                if length > end:
                    continue
                token = rank(body[end - length:end])
                if token is None:
                    continue
                if length == end:
                    if vocabulary.is_made(token):
                        break
                    continue
                before = last[end - length]
                fits = follows.get(before << 32 | token)
                if fits or (fits is None and vocabulary.may_follow(before, token)):
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {body[end - 1]}")
            last.append(token)
            yield end

    def become(self, body: bytes) -> None:
        """Change to ``body``, keeping the entries of the beginning that both share."""
        shared = len(os.path.commonprefix([self._body, body]))
        self._body = body
        del self._last[shared + 1:]
        for _ in self._entries(shared):
            pass

    def append(self, more: bytes) -> None:
        """Add bytes at the end."""
        start = len(self._body)
        self._body += more
        for _ in self._entries(start):
            pass

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``stop``; returns how many entries that took."""
        before = self._last[stop + 1:]
        self._body = self._body[:start] + new + self._body[stop:]
        del self._last[start + 1:]
        edited, same = start + len(new), 0
        for end in self._entries(start):
            if end > edited:
                same = same + 1 if self._last[end] == before[end - edited - 1] else 0
                if same >= self._vocabulary.longest:
                    self._last += before[end - edited:]
                    return end - start
        return len(self._body) - start

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        found, end = [], len(self._body)
        while end:
            found.append(self._last[end])
            end -= len(self._vocabulary.tokens[self._last[end]])
        return found[::-1]


class Encoder(dict):
    """Piece -> its ids; filled as pieces are first seen, emptied when it has grown large."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in alphabetical order, each from the beginning it shares with the one before."""
        if len(self) > _HELD_PIECES:
            self.clear()
        table = PrefixTable(self.vocabulary)
        for body, piece in sorted((piece.encode(), piece) for piece in pieces.difference(self)):
            whole = self.vocabulary.ranks.get(body)
            if whole is None:
                table.become(body)
            self[piece] = (whole,) if whole is not None else tuple(table.ids())

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, list[int]]]:
        """The ids of ``texts`` in order, as (number of the text, ids of its next part)."""
        held: list[tuple[int, list[str]]] = []
        size = 0

        def encoded() -> Iterator[tuple[int, list[int]]]:
            self._learn(set(chain.from_iterable(pieces for _, pieces in held)))
            for number, pieces in held:
                yield number, list(chain.from_iterable(map(self.__getitem__, pieces)))
            held.clear()

        for number, text in enumerate(texts):
            at = 0
            while at < len(text):
                cut = _CUT.search(text, at + _SLICE)
                end = cut.end() if cut else len(text)
                held.append((number, PIECE.findall(text, at, end)))
                size += end - at
                at = end
                if size >= _SLICE:
                    yield from encoded()
                    size = 0
        yield from encoded()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


_encoders: dict[bytes, Encoder] = {}


def token_encoder(lines: bytes) -> Encoder:
    """One encoder per Python worker and vocabulary."""
    key = hashlib.sha256(lines).digest()
    if key not in _encoders:
        _encoders[key] = Encoder(Vocabulary.parse(lines))
    return _encoders[key]


def _vocabulary_lines(docs: DataFrame, vocabulary: str):
    with open(vocabulary, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the token ids of each whole text.

    ``vocabulary`` is the path, on the driver, of a rank file (under 1 MB; every
    executor gets it).  Markers such as an end-of-text sign are ordinary text.  NULL and
    empty texts have no ids; repeated rows are encoded each; other columns are left out.
    """
    lines = _vocabulary_lines(docs, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(lines.value)
        for batch in batches:
            ids: list[list[int]] = [[] for _ in range(len(batch))]
            for row, part in encoder.encode(body.as_py() or "" for body in batch.column(1)):
                ids[row] += part
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=[key, "ids"])

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        encode, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``body``, the bytes that each row's ids stand for; NULL ids give no bytes."""
    lines = _vocabulary_lines(encoded, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(lines.value)
        for batch in batches:
            bodies = [encoder.decode(row.as_py() or []) for row in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bodies, pa.binary())], names=[key, "body"])

    return encoded.select(F.col(f"`{key}`"), F.col(f"`{ids}`")).mapInArrow(
        decode, f"`{key}` {encoded.schema[key].dataType.simpleString()}, body binary")


def digest_round_trip(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, decode the ids, and keep only counts and digests.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by a space) and ``decoded_sha256``
    (of the decoded bytes).  It equals digesting the results of ``encode_documents`` and
    ``decode_documents``, but ids never leave the task and a long text is never held as one
    list of ids.  NULL texts count as empty.
    """
    lines = _vocabulary_lines(docs, vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(lines.value)
        names = {rank: b" %d" % rank for rank in encoder.vocabulary.tokens}
        for batch in batches:
            counts = [0] * len(batch)
            written, decoded = ([hashlib.sha256() for _ in counts] for _ in range(2))
            for row, ids in encoder.encode(body.as_py() or "" for body in batch.column(1)):
                listed = b"".join(map(names.__getitem__, ids))
                written[row].update(listed if counts[row] else listed[1:])
                decoded[row].update(encoder.decode(ids))
                counts[row] += len(ids)
            hexes = [pa.array([digest.hexdigest() for digest in digests], pa.string()) for digests in (written, decoded)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *hexes],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string")).mapInArrow(
        digest, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")
