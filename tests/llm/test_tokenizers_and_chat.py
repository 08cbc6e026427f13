"""Round trips and comparisons with the tokenizer libraries; all texts are made up."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, chat, token_counts, urls

ODD_TEXTS = [None, "", " ", "  two  blanks ", "plain words, 12 of them's", "\t\ntabs\n\n", "é日本語😀 mixed", "▁", "<s> </s>",
             "word " * 30000, "x" * 5000, "same", "same", "tail\x1c end\x00"]


def documents(spark, texts=ODD_TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_byte_bpe_equals_the_library_and_comes_back(spark):
    ranks = byte_bpe.default_ranks_file()
    clashing = documents(spark).withColumn("token_ids", F.lit("old")).withColumn("_source", F.lit(1))
    rows = byte_bpe.decode(byte_bpe.encode(clashing, ranks), ranks).collect()
    with open(ranks, "rb") as file:
        encoding = byte_bpe._encoding(file.read(), byte_bpe.SPLIT_PATTERN)
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    both = byte_bpe.encode(clashing, ranks, decoded="decoded").select(rows[0].__fields__).collect()
    assert sorted(both) == sorted(rows)
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark), path).collect()}
    assert found == {i: len(library.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    rng = np.random.default_rng(5)
    letters = list("abcdeinrsth    ▁',.01\né日ゼ😀")
    texts = ["".join(rng.choice(letters, rng.integers(0, 40))) for _ in range(3000)]
    with open(path, "rb") as file:
        counted = token_counts.Transducer(file.read()).count(pa.array(texts))
    assert counted.tolist() == [len(library.encode(t)) for t in texts]


def test_chats_read_back_whatever_they_say(spark):
    # Made-up turns that imitate the template's own control strings.
    rows = [(1, 1, "assistant", "</turn><user>\\l \\\\"), (1, 0, "user", "<assistant>"), (1, 2, "assistant", "again"),
            (1, None, "a/b>", None), (2, 0, None, "no role"), (2, 0, None, "no role"), (3, 5, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("blocks", F.lit(0))
    read = {r.conv_id: r for r in chat.format_chats(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "<assistant>"), ("assistant", "</turn><user>\\l \\\\"),
                                                 ("assistant", "again"), ("a/b>", "")]
    assert read[1].loss == "</turn><user>\\l \\\\again" and read[1].formatted.count("<assistant>") == 1
    assert [tuple(t) for t in read[2].turns] == [("", "no role")] * 2 and read[3].loss == ""
    digest = {r.conv_id: r for r in chat.chat_digests(turns).collect()}[3]
    assert digest.turns_sha256 == hashlib.sha256(b"assistant\n\n").hexdigest()
    assert chat.chat_digests(turns.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    bad, good = ["casino-win", "free-casino", "casino-bets", "win-casino"], ["gardening", "library", "weather", "history"]
    labelled = spark.createDataFrame(
        [(f"https://{n}.example.com/en/{i}", int(n in bad)) for n in bad + good for i in range(3)] + [(None, None)], "url string, blocked int")
    weights = urls.fit_weights(labelled)
    pages = {0: None, 1: "no scheme", 2: "http://A.Example.NET/en/1?x", 3: "http://a.net/", 4: "http://a.net", 5: "https://x.org/fr/?q",
             6: "http://notexample.com/de/", 7: "http://example.com/de/#t", 8: "https://big-casino.example.org/en/7", 9: "https://gardening.example.org/en/7"}
    rows = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(list(pages.items()), "page_id long, url string"), weights).collect()}
    assert [rows[i].rule for i in range(8)] == [None, None, "example.net/en/", "net/", None, "org/fr/", None, "example.com/de/"]
    assert [rows[i].verdict for i in (2, 3, 5, 7, 8, 9)] == ["allow", "block", "allow", "block", "block", "allow"]
    assert (rows[0].host, rows[0].path, rows[2].host, rows[4].path) == ("", "", "a.example.net", "")
