"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges decide which token may follow which: two neighbouring tokens are
right exactly if replaying the merges around their seam never joins across it.
That makes a nondeterministic transducer whose states are "last token, bytes
read of the next one". It is determinised lazily: a set of such guesses
becomes a state when a text first reaches it, and tokens are emitted as soon
as all guesses agree on them, which takes no more bytes than the longest token has.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.memo import Memo
from mailgraph.llm.word_ids import blank_chunks

# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_BYTES, SEAM_BYTES, MAX_STATES = 128 << 20, 64 << 20, 300_000
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a rank file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class BytePairTransducer:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.starts = {token[:n] for token in ranks for n in range(1, len(token))}
        self.split = regex.compile(pattern).findall
        self.edges: dict[int, tuple[list[int], list[int]]] = {}
        self.fits = Memo(self._seam_of, SEAM_BYTES)
        self.memo = Memo(self._follower, MEMO_BYTES)
        self._forget_states()

    def _forget_states(self) -> None:
        start = ((b"", -1, ()),)
        self.numbers, self.states, self.moves = {start: 0}, [start], [{}]

    def _chains(self, token: int) -> tuple[list[int], list[int]]:
        """The tokens that the merges make at the right and the left edge of ``token``, smallest first."""
        if token not in self.edges:
            parts = [bytes([b]) for b in self.token_bytes[token]]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 1:
                self.edges[token] = [token], [token]
            else:
                left, right = (self.ranks[p] for p in parts)
                self.edges[token] = [*self._chains(right)[0], token], [*self._chains(left)[1], token]
        return self.edges[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves the seam between them open."""
        return self.fits[left, right]

    def _seam_of(self, pair: tuple[int, int]) -> bool:
        left, right = pair
        return self._seam_stays(self._chains(left)[0], self._chains(right)[1])

    def _seam_stays(self, ending: list[int], beginning: list[int]) -> bool:
        i = j = 0
        while True:
            across = self.ranks.get(self.token_bytes[ending[i]] + self.token_bytes[beginning[j]], NEVER)
            grow_left = ending[i + 1] if i + 1 < len(ending) else NEVER
            grow_right = beginning[j + 1] if j + 1 < len(beginning) else NEVER
            # Merges run by rank and, within a rank, from the left.
            if across < grow_left and across <= grow_right:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _determinise(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Build the move from a state on a byte: the next state and the tokens that are now certain."""
        guesses = []
        for begun, last, pending in self.states[number]:
            grown = begun + bytes([byte])
            token = self.ranks.get(grown)
            if token is not None and (last < 0 or self.may_follow(last, token)):
                guesses.append((b"", token, (*pending, token)))
            if grown in self.starts:
                guesses.append((grown, last, pending))
        sure = 0
        shortest = min(len(g[2]) for g in guesses)
        while sure < shortest and len({g[2][sure] for g in guesses}) == 1:
            sure += 1
        emitted = guesses[0][2][:sure]
        state = tuple((begun, last, pending[sure:]) for begun, last, pending in guesses)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        self.moves[number][byte] = move = (self.numbers[state], emitted)
        return move

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MAX_STATES:
            self._forget_states()
        state, out = 0, []
        for byte in piece:
            move = self.moves[state].get(byte)
            state, emitted = move if move is not None else self._determinise(state, byte)
            if emitted:
                out += emitted
        return out + list(next(pending for begun, _, pending in self.states[state] if not begun))

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array("I")
        for piece in self.split(chunk):
            ids.extend(self.encode_piece(piece.encode()))
        return ids.tobytes()

    def _follower(self, chunk: str) -> bytes:
        return self._encode_chunk(" " + chunk)

    def encode(self, text: str) -> array:
        """The ids of a whole text, as an array of unsigned 32-bit numbers."""
        head, *rest = blank_chunks(text)
        return array("I", self._encode_chunk(head) + b"".join(map(self.memo.__getitem__, rest)))

    def decode(self, ids: Iterable[int], at_once: int = 4096) -> Iterator[str]:
        """Yield the text in parts of whole characters; bytes that are no UTF-8 become replacement characters.

        The decoder's state carries a character's first bytes from one part
        of the ids to the next, so ids may arrive in parts of any size.
        """
        characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        ids = array("I", ids)
        for at in range(0, len(ids), at_once):
            yield characters.decode(b"".join(map(self.token_bytes.__getitem__, ids[at : at + at_once])))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=1)
def transducer(rank_file: str) -> BytePairTransducer:
    """One transducer for each worker process, so the states it has built serve all its tasks."""
    return BytePairTransducer(read_ranks(rank_file))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text, decode the ids again and return doc_id, n_tokens and digests of both.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit numbers,
    ``decoded_sha256`` over the decoded text in UTF-8. A null text is empty.
    """

    def run(batches):
        coder = transducer(rank_file)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in coder.decode(ids):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), decoded.hexdigest()))
            n, sent, back = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(sent, pa.string()), pa.array(back, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
