"""SentencePiece encoding by a streaming Viterbi search, and decoding.

Positions are searched from left to right, each with a pointer back to where its last piece begins.
Only the positions since the last settled boundary are kept: once the paths of all positions that a
further piece can still start from go back to one boundary, the ids before it are final.

In a unigram model the path with the highest total score wins. In a merge model (BPE) two pieces may
follow each other only if merging their characters by rank never joins them. Then every position has
exactly one way back, and the path is the one that merging the whole text would give.

Where two characters meet that stand side by side in no piece, such as a letter and the next word's
space, every path settles. Texts are cut at these places first, and what stands between two of them
is encoded once and remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
#: An unknown character scores so much less than the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Remembered segments of a task; beyond that it starts anew.
REMEMBERED = 600_000
#: A worker lets its codec go when no task has used it for so long.
IDLE_SECONDS = 5.0
MODEL_FILE = "piece_bpe_32k.model"


class Codec(dict):
    """Ids of text segments by segment, as int32 bytes; found on first use."""

    def __init__(self, model: bytes):
        spec = ModelProto()
        spec.ParseFromString(model)
        kind = ModelProto.SentencePiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = {p.piece: (i, p.score) for i, p in enumerate(spec.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        self.names = [p.piece for p in spec.pieces]
        self.longest = max(map(len, self.pieces))
        #: Every ending of a piece; those that are pieces themselves with id and score.
        self.tails = {p[k:]: (-1, 0.0) for p in self.pieces for k in range(len(p))} | self.pieces
        self.unknown = min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        texts = [bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE else b"" if p.type == kind.CONTROL
                 else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.letters = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.array([len(t) for t in texts])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        #: Pieces that may follow each piece, and pairs that merging joins, as far as they have come up.
        self.apart: dict[int, set[int]] = {}
        self.joined: set[tuple[int, int]] = set()
        chars = sorted({c for p in self.pieces for c in p})
        #: Characters by number, 0 for others; and which may stand side by side in a piece.
        self.number = np.zeros(0x110000, np.int32)
        self.number[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.meet = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        pairs = np.array([(ord(x), ord(y)) for p in self.pieces for x, y in zip(p, p[1:])])
        self.meet[self.number[pairs[:, 0]], self.number[pairs[:, 1]]] = True
        self.prefix = self.model.normalize("a").startswith(SPACE)

    def __missing__(self, segment: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.apart.clear()
            self.joined.clear()
        ids = np.array(list(self.search(segment)), np.int32).tobytes()
        if len(segment) <= 64:
            self[segment] = ids
        return ids

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces, best merge first, leaves the border between them."""
        parts, border = [*left, *right], len(left)
        while True:
            merges = [(-self.pieces[x + y][1], i) for i, (x, y) in enumerate(zip(parts, parts[1:])) if x + y in self.pieces]
            if not merges:
                return True
            i = min(merges)[1]
            if i + 1 == border:
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            border -= i < border

    def _may_follow(self, left: int, right: int) -> bool:
        if (left, right) in self.joined:
            return False
        if self._stay_apart(self.names[left], self.names[right]):
            self.apart.setdefault(left, set()).add(right)
            return True
        self.joined.add((left, right))
        return False

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation, each as soon as it is settled."""
        tails, merges, apart, longest = self.tails, self.merges, self.apart, self.longest
        settled, before = 0, -1
        scores, starts, ids = [0.0], [0], [-1]
        for end in range(1, len(text) + 1):
            score, start, piece = None, end - 1 - settled, -1
            begin = end - 1
            while begin >= settled:
                found = tails.get(text[begin:end])
                if found is None:
                    break
                right, gain = found
                if right >= 0:
                    at = begin - settled
                    if merges:
                        left = ids[at] if at else before
                        if left < 0 or right in apart.get(left, ()) or self._may_follow(left, right):
                            score, start, piece = 0.0, at, right
                            break
                    elif score is None or scores[at] + gain >= score:
                        score, start, piece = scores[at] + gain, at, right
                begin -= 1
            if score is None or (start < end - 1 - settled and not merges and text[end - 1] not in tails):
                score, start, piece = scores[end - 1 - settled] + self.unknown, end - 1 - settled, -1
            scores.append(score)
            starts.append(start)
            ids.append(piece)
            if end - settled >= 4 * longest:
                alive = set(range(len(ids) - longest, len(ids)))
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(starts[last])
                meet = alive.pop()
                if meet:
                    yield from self._path(text[settled : settled + meet], starts, ids, meet)
                    before, settled = ids[meet], settled + meet
                    scores = [s - scores[meet] for s in scores[meet:]]
                    starts = [s - meet for s in starts[meet:]]
                    ids = ids[meet:]
        yield from self._path(text[settled:], starts, ids, len(text) - settled)

    def _path(self, text: str, starts: list[int], pieces: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end:
            if pieces[end] >= 0:
                ids.append(pieces[end])
            elif self.bytes:
                ids += [self.bytes[b] for b in reversed(text[starts[end] : end].encode())]
            else:
                ids.append(self.model.unk_id())
            end = starts[end]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, normalised as the model asks."""
        text = self.model.normalize(text)
        chars = self.number[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        cuts = (np.flatnonzero(~self.meet[chars[:-1], chars[1:]]) + 1).tolist()
        segments = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        return np.frombuffer(b"".join(map(self.__getitem__, segments)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.begins[ids] - ends + lengths, lengths)
        text = self.letters[places].tobytes().decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


class _Shared:
    """The codec of a Python worker, and the timer that lets it go."""

    codec: Codec | None = None
    model = b""
    timer: Timer | None = None

    @classmethod
    def release(cls) -> None:
        cls.codec = None


@contextmanager
def shared_codec(model: bytes) -> Iterator[Codec]:
    """One codec for all tasks of a Python worker: later ones find the segments of earlier ones.

    Workers outlive a job, so a codec that no task has used for IDLE_SECONDS is let go.
    """
    if _Shared.timer:
        _Shared.timer.cancel()
    codec = _Shared.codec if _Shared.model == model else None
    codec = codec if codec is not None else Codec(model)
    _Shared.codec, _Shared.model = codec, model
    try:
        yield codec
    finally:
        _Shared.timer = Timer(IDLE_SECONDS, _Shared.release)
        _Shared.timer.daemon = True
        _Shared.timer.start()


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared_codec(model) as codec:
            for batch in batches:
                texts = batch.column("text")
                for a in range(0, len(texts), 500):
                    some = texts[a : a + 500].to_pylist()
                    ids = [None if t is None else codec.encode(t) for t in some]
                    same = [None if t is None else codec.decode(i) == t for t, i in zip(some, ids)]
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(a, 500).columns, pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())],
                        names=[*batch.schema.names, "ids", "round_trip"])
    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with shared_codec(model) as codec:
            for batch in batches:
                texts = [None if i is None else codec.decode(np.array(i, np.int32)) for i in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])
    return run


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add to each row ``ids``, the pieces of its whole text, and ``round_trip``: decoding them gives the text again.

    Both are null for a null text; an empty text has no ids. Columns of these names are replaced. A literal U+2581
    stands for a space in this format, so a text that holds one does not come back as it was.
    """
    docs = docs.drop("ids", "round_trip")
    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])
    return docs.mapInArrow(_encode(model), schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids`` (null for null ids)."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(model), T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document's whole text, and whether decoding restores it."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return encode_texts(docs, read_model()).select(
        "doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids", "round_trip")
