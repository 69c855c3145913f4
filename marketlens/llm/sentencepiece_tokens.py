"""SentencePiece encoding and decoding with the tokenizers library as the backend.

The model file is parsed, and its normaliser, white-space marker, pieces, scores and
byte fallback are rebuilt as a tokenizer that encodes whole batches on several
threads. No piece of the usual models reaches into the next word, so a text is
encoded word by word, and each distinct word once. The original library encodes it
too, and every text tells in how many words the two differ; ``differing_words`` lists them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from marketlens.llm.shingles import LETTER, span_hashes, text_blocks
from marketlens.llm.tables import corpus_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Distinct words remembered per Python worker before the table starts anew.
WORD_TABLE = 1 << 18
#: Bytes of text, or tokens, worked on at once, and words encoded at once.
BLOCK = 1 << 19
WORD_BATCH = 1 << 13
ROWS = 512
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


def _merges(pieces: dict[str, tuple[int, float]]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first."""
    found = []
    for piece, (number, score) in pieces.items():
        for i in range(1, len(piece)):
            left, right = piece[:i], piece[i:]
            if left in pieces and right in pieces:
                found.append((-score, number, pieces[left][0], pieces[right][0], (left, right)))
    return [pair for *_, pair in sorted(found)]


def rebuild(model: bytes) -> Tokenizer:
    """The tokenizer that a serialised SentencePiece model (unigram or BPE) describes."""
    proto = model_pb2.ModelProto.FromString(model)
    spec, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    if kind not in (_UNIGRAM, _BPE) or any(p.type == _USER_DEFINED for p in proto.pieces):
        raise ValueError("only unigram and BPE models without user-defined pieces are supported")
    unknown = proto.trainer_spec.unk_id
    if kind == _UNIGRAM:
        backend = models.Unigram([(p.piece, p.score) for p in proto.pieces], unknown, proto.trainer_spec.byte_fallback)
    else:
        normal = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        vocabulary = {p.piece: i for i, p in enumerate(proto.pieces)}
        backend = models.BPE(
            vocabulary, _merges(normal), unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=proto.trainer_spec.byte_fallback
        )
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if spec.add_dummy_prefix else []
    built = Tokenizer(backend)
    built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces):  # no piece reaches into the next word
        built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    first = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []
    built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *first])
    built.encode_special_tokens = True
    return built


class _Codec:
    """Encodes and decodes columns; one per model and Python worker."""

    def __init__(self, model: bytes):
        self.rebuilt, self.original = rebuild(model), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.by_word = self.rebuilt.pre_tokenizer is not None
        self.words = Tokenizer(self.rebuilt.model)
        proto = model_pb2.ModelProto.FromString(model)
        self.plain = not proto.normalizer_spec.precompiled_charsmap and not proto.normalizer_spec.remove_extra_whitespaces
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.compares_words = self.by_word and self.plain and self.prefix  # else a word by itself may differ from one in a text
        pieces = [bytes([int(p.piece[1:-1], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self.piece_ends = np.cumsum([len(p) for p in pieces])
        self.piece_sizes = np.array([len(p) for p in pieces])
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[int, int] = {}
        self.ids, self.ends, self.differs = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, bool)

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Texts as the model's normaliser leaves them, with spaces for its marks."""
        if not self.plain:
            texts = pa.array([self.rebuilt.normalizer.normalize_str(t) for t in texts.to_pylist()], pa.large_string())
        elif self.prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        return pc.replace_substring(texts, MARK, " ")

    def learn(self, hashes: list[int], words: list[str]) -> None:
        """Encode new words with both libraries. The rebuilt tokenizer's ids count; differences are remembered."""
        ours = [e.ids for e in self.words.encode_batch_fast([w.replace(" ", MARK) for w in words], add_special_tokens=False)]
        theirs = self.original.encode([w[1:] for w in words]) if self.compares_words else ours
        # The original library puts the first space itself, but not before nothing.
        self.differs = np.append(self.differs, np.array([bool(b) and a != b for a, b in zip(ours, theirs)], bool))
        self.numbers.update(zip(hashes, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ours for i in x), np.int32)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in ours], dtype=np.int64))

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids text after text, and per text their number and that of differing words. A word has the spaces before it."""
        if not len(data):
            return np.empty(0, np.int32), *np.zeros((2, len(offsets) - 1), np.int64)
        if len(self.numbers) > WORD_TABLE:
            self.forget()
        space = data == 32
        begins = space & np.append(True, ~space[:-1])
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes, first, place = np.unique(span_hashes(data, starts, ends, LETTER), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self.numbers]
        whole = data.tobytes() if new else b""
        for k in range(0, len(new), WORD_BATCH):
            some = new[k : k + WORD_BATCH]
            self.learn([hashes[i] for i in some], [whole[starts[first[i]] : ends[first[i]]].decode() for i in some])
        numbers = np.fromiter(map(self.numbers.__getitem__, hashes), np.int64, len(hashes))[place]
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        stops = np.append(0, np.cumsum(sizes))
        flat = self.ids[np.arange(stops[-1]) + np.repeat(self.ends[numbers] - stops[:-1], sizes)]
        first_word = np.searchsorted(starts, offsets)
        return flat, np.diff(stops[first_word]), np.diff(np.append(0, np.cumsum(self.differs[numbers]))[first_word])

    def encode_by_word(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        blocks = [self.encode_block(data, offsets) for _, data, offsets in text_blocks(self.normalised(texts), BLOCK)]
        kinds = (np.int32, np.int64, np.int64)
        flat, counts, differing = (np.concatenate([np.empty(0, kind), *part]) for kind, part in zip(kinds, zip(*blocks) if blocks else ((), (), ())))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), flat), pa.array(differing, pa.int64())

    def compared(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The token ids of each text, and in how many words the original library differs.

        Where words can't be compared by themselves, a differing text counts as one.
        """
        texts = texts.fill_null("")
        if self.compares_words:
            return self.encode_by_word(texts)
        ids = self.encode(texts)
        return ids, pa.array([int(a != b) for a, b in zip(ids.to_pylist(), self.original.encode(texts.to_pylist()))], pa.int64())

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if self.by_word:
            return self.encode_by_word(texts)[0]
        return pa.array([e.ids for e in self.rebuilt.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)], pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        flat, found, row = ids.flatten().to_numpy(zero_copy_only=False), [], 0
        while row < len(ids):
            end = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK, "right")) - 1)
            found += self.decode_block(flat[ends[row] : ends[end]], ends[row : end + 1] - ends[row])
            row = end
        return pa.array(found, pa.string())

    def decode_block(self, flat: np.ndarray, rows: np.ndarray) -> list[str]:
        sizes = self.piece_sizes[flat]
        ends = np.append(0, np.cumsum(sizes))
        data = self.piece_bytes[np.arange(ends[-1]) + np.repeat(self.piece_ends[flat] - sizes - ends[:-1], sizes)]
        starts, stops = ends[rows[:-1]], ends[rows[1:]]
        if self.prefix:  # the space that encoding put in front
            starts = starts + ((stops > starts) & (np.append(data, 0)[starts] == 32))
        whole = data.tobytes()
        return [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts, stops)]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> _Codec:
    return _Codec(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32,000-piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """Token ids of each text; none for null or an empty text."""

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            yield codec.encode(texts)

    return F.arrow_udf(encoded, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of token ids; bytes that form no character are replaced."""

    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for ids in batches:
            yield codec.decode(ids)

    return F.arrow_udf(decoded, "string")(ids)


def differing_words(docs: DataFrame, model: bytes) -> DataFrame:
    """The distinct words of all texts that the original library encodes otherwise."""

    def differs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for words in batches:
            yield pa.array([a.as_py() != b for a, b in zip(codec.encode(words), codec.original.encode(words.to_pylist()))], pa.bool_())

    words = docs.select(F.explode(F.split("text", " ")).alias("word")).distinct()
    return words.filter(F.arrow_udf(differs, "boolean").asNondeterministic()("word"))


def tokenised(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, token_ids, n_tokens, the text decoded again and n_differing, for every row; a null text counts as empty.

    n_differing is the number of words that the original library encodes otherwise.

    Both steps share a Python worker, and so its tables. Results leave it a few rows
    at a time, which keeps its memory small whatever the size of Spark's batches.
    """

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            for row in range(0, max(len(texts), 1), ROWS):
                ids, differing = codec.compared(texts.slice(row, ROWS))
                yield pa.StructArray.from_arrays([ids, codec.decode(ids), differing], ["token_ids", "decoded", "n_differing"])
            pa.default_memory_pool().release_unused()

    found = F.arrow_udf(both, "token_ids array<int>, decoded string, n_differing long")(F.col("text"))
    found = docs.select("doc_id", found.alias("found"))
    return found.select("doc_id", "found.token_ids", F.size("found.token_ids").alias("n_tokens"), "found.decoded", "found.n_differing")


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole documents table."""
    return tokenised(corpus_table(spark, folder, "documents"), read_model())
