"""Byte-level BPE: texts to token ids and back, by a local file of ranks.

Ids are stored as one binary value per text, four little-endian bytes an id: a quarter
of the size of an array of longs, and ready to be concatenated into training shards.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.columns import add_columns

#: How a text is split before merging: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Long texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16

#: A space after a non-blank always starts a new match, so a text may be cut before it.
_SAFE_CUT = re.compile(r"(?<=\S) ")


def default_ranks_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """The text in pieces of at least `size` characters, cut only where no match can span the cut."""
    cuts = [0]
    while (found := _SAFE_CUT.search(text, cuts[-1] + size)) is not None:
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode(df: DataFrame, ranks_file: str, text: str = "text", ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN, decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, as packed little-endian 32-bit integers.

    With `decoded`, a column of that name has the bytes that the ids stand for, decoded by the same worker.

    No special tokens are recognised or added. A null or empty text has no ids (an empty
    value). Other columns stay; one already named `ids` is replaced.
    """
    with open(ranks_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def compute(texts: pa.Array) -> list[pa.Array]:
        encoding = _encoding(ranks.value, pattern)
        packed = (b"".join(encoding.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes()
                           for piece in pieces(value or "")) for value in texts.to_pylist())
        found = pa.array(packed, pa.binary())
        return [found] if decoded is None else [found, _decoded(encoding, found)]

    names = [ids] if decoded is None else [ids, decoded]
    return add_columns(df, text, T.StructType([T.StructField(name, T.BinaryType()) for name in names]), compute)


def _decoded(encoding: tiktoken.Encoding, packed: pa.Array) -> pa.Array:
    return pa.array([encoding.decode_bytes(np.frombuffer(value or b"", "<u4").tolist()) for value in packed.to_pylist()], pa.binary())


def decode(df: DataFrame, ranks_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes.

    The bytes are those of the ids as they are, so ids that end inside a character are fine.
    """
    with open(ranks_file, "rb") as file:
        ranks = df.sparkSession.sparkContext.broadcast(file.read())

    def compute(packed: pa.Array) -> list[pa.Array]:
        return [_decoded(_encoding(ranks.value, SPLIT_PATTERN), packed)]

    return add_columns(df, ids, T.StructType([T.StructField(decoded, T.BinaryType())]), compute)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and give both as digests per document."""
    ranks_file = default_ranks_file()
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, ranks_file).select("doc_id", "token_ids")
    return decode(encoded, ranks_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
