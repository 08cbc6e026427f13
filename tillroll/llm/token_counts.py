"""Token counts from a finite-state transducer compiled out of a sentencepiece BPE model.

Reading a text from left to right, the last token of what was read so far depends only on
which pieces could still grow and which token stood before each of them. Those are the
states. Every transition carries how many tokens more, or fewer, the text has with the next
character, so counting needs no merging. Transitions are compiled when first met, with the
library itself telling whether two tokens may stand side by side.

A blank after a non-blank leads to the same state from anywhere, as no piece continues over
it. So texts are cut there into chunks whose state maps are constant: all chunks run side by
side, and composing their maps comes down to prefix sums of their counts.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from tillroll.llm.columns import add_columns

TOKEN_LIMIT = 4096
BLANK = 0x2581  # how the model writes a space
NORMAL, USER_DEFINED, BPE = 1, 4, 2

#: Transitions held in memory; beyond the limit they are dropped and compiled again as needed.
_SLOT_BITS, _MOST_TRANSITIONS = 22, 1 << 20
#: Fewer chunks than this are not worth a step over arrays.
_FEW_CHUNKS = 4
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)

State = tuple[tuple[str, str | None, int], ...]


class Transducer:
    """States are tuples of (unfinished piece, token before it, tokens since then)."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != BPE or not spec.trainer_spec.byte_fallback \
                or spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces \
                or any(p.type == USER_DEFINED for p in spec.pieces):
            raise ValueError("only BPE models with byte fallback that take texts as they are can be compiled")
        self.begins_blank = spec.normalizer_spec.add_dummy_prefix
        spec.normalizer_spec.add_dummy_prefix = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.pieces = {p.piece for p in spec.pieces if p.type == NORMAL}
        self.unfinished = {piece[:k] for piece in self.pieces for k in range(len(piece))}
        if any(chr(BLANK) in piece.lstrip(chr(BLANK)) for piece in self.pieces):
            raise ValueError("pieces that continue over a blank can't be compiled")
        self.clear()

    def clear(self) -> None:
        self.keys = np.full(1 << _SLOT_BITS, _FREE, np.uint64)
        self.targets = np.zeros(1 << _SLOT_BITS, np.int32)
        self.emitted = np.zeros(1 << _SLOT_BITS, np.int16)
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.held = 0
        self.start = self._number((("", None, 0),))

    def _number(self, state: State) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _may_follow(self, before: str | None, token: str) -> bool:
        if before is None:
            return True
        pair = (before, token)
        if pair not in self.neighbours:
            self.neighbours[pair] = self.library.encode(before + token, out_type=str) == [before, token]
        return self.neighbours[pair]

    def _compile(self, state: State, char: str) -> tuple[State, int]:
        """The next state, and how many tokens the character adds."""
        for begun, before, since in state:
            token = begun + char
            if token in self.pieces and self._may_follow(before, token):
                more = 1 - since
                grown = [(b + char, t, n + more) for b, t, n in state if b + char in self.unfinished]
                return (*grown, ("", token, 0)), more
        return (("", None, 0),), len(char.encode())  # no piece has it: one token for each byte

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each transition is held, or the free slot where it belongs."""
        slots = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        taken = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != _FREE))
        while len(taken):
            slots[taken] = (slots[taken] + 1) & ((1 << _SLOT_BITS) - 1)
            there = self.keys[slots[taken]]
            taken = taken[(there != keys[taken]) & (there != _FREE)]
        return slots

    def step(self, states: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and emitted counts of many (state, character) pairs."""
        keys = states.astype(np.uint64) << np.uint64(21) | chars
        slots = self._slots(keys)
        missing = self.keys[slots] == _FREE
        if missing.any():
            for key in np.unique(keys[missing]):
                state, more = self._compile(self.states[int(key) >> 21], chr(int(key) & 0x1FFFFF))
                slot = self._slots(np.array([key], np.uint64))[0]
                self.keys[slot], self.targets[slot], self.emitted[slot] = key, self._number(state), more
                self.held += 1
            slots = self._slots(keys)
        return self.targets[slots], self.emitted[slots]

    def _walk(self, state: int, chars: np.ndarray) -> int:
        """The tokens that a run of characters adds from one state."""
        total, known = 0, {}
        for char in chars.tolist():
            if (state, char) not in known:
                target, more = self.step(np.array([state]), np.array([char], np.uint64))
                known[state, char] = int(target[0]), int(more[0])
            state, more = known[state, char]
            total += more
        return total

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        if self.held > _MOST_TRANSITIONS:
            self.clear()
        texts = pc.fill_null(texts, "")
        sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        filled = np.flatnonzero(sizes)
        if not len(filled):
            return np.zeros(len(texts), np.int64)
        chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        chars[chars == 32] = BLANK
        begins = (np.cumsum(sizes) - sizes)[filled]
        cut = chars == BLANK
        cut[1:] &= chars[:-1] != BLANK
        cut[begins] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(chars)))
        first = np.searchsorted(starts, begins)

        states, counts = np.full(len(starts), self.start), np.zeros(len(starts), np.int64)
        if self.begins_blank:
            states[first], counts[first] = self.step(states[first], np.full(len(first), BLANK, np.uint64))
        order = np.argsort(-lengths, kind="stable")
        starts, states, totals = starts[order], states[order], counts[order]
        running = len(order) - np.searchsorted(lengths[order][::-1], np.arange(1, lengths.max() + 1))
        for k, n in enumerate(running):
            if n < _FEW_CHUNKS:  # very long chunks left: one by one is faster
                for i in range(n):
                    totals[i] += self._walk(int(states[i]), chars[starts[i] + k: starts[i] + lengths[order[i]]])
                break
            states[:n], more = self.step(states[:n], chars[starts[:n] + k])
            totals[:n] += more
        counts[order] = totals
        out = np.zeros(len(texts), np.int64)
        out[filled] = np.add.reduceat(counts, first)
        return out


@functools.lru_cache(maxsize=2)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def count_tokens(df: DataFrame, model_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without begin or end marks.

    Special strings inside a text are ordinary text. Null and empty texts have no tokens.
    Other columns stay; one already named `count` is replaced.
    """
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())
    return add_columns(df, text, T.StructType([T.StructField(count, T.LongType())]),
                       lambda texts: [pa.array(_transducer(model.value).count(texts))])


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
