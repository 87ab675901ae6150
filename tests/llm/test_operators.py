"""The corpus operators on small rows made up for the tests, against plain versions of each."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from lakehop.llm import (
    byte_bpe, chat, fingerprints, licenses, line_rules, mixing, near_duplicates, quality, suffix_dedup, toxicity,
)

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 else "host", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "one", "é" * 130, "same words again and again " * 40, "same words again and again " * 40]


def test_suffix_order():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab") for _ in range(300)) + b"a" * 200
    text += text[40:300]
    at, group = np.arange(len(text) - 100), np.arange(len(text) - 100) % 3
    order, same = suffix_dedup.suffix_order(np.frombuffer(text + bytes(110), np.uint8), at, group, 100)
    keys = [(group[i], text[i:i + 100]) for i in order]
    assert keys == sorted(keys)
    assert same.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:])]


def test_repeats(spark):
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(260))
    texts = [*ODD, "x" + passage, passage[:99], "y" + passage[50:220] + "z", passage + passage]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    rows = suffix_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: bytes(r["kept_bytes"]) for r in rows} == expected
    assert suffix_dedup.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_byte_pairs(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(path) as lines:
        ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(lines.readlines()))}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [*ODD, "don't WE'LL 's''re <|endoftext|>", "a" * 700, "\x85 \xa0x\n\n  y", "漢字😀" * 90]
    texts += ["".join(rng.choice(" \n'stmrevl aZ9é漢.!") for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = byte_bpe.decode_texts(byte_bpe.encode_texts(documents(spark, texts), path), path).collect()
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_large_groups(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(104)]
    chain = [" ".join([*(f"new{j}" for j in range(5 * i)), *base[5 * i:]]) for i in range(12)]
    copies = [" ".join([*base, f"end{i}"]) for i in range(30)]
    alone = [" ".join(f"x{i}y{j}" for j in range(104)) for i in range(3)]
    docs = documents(spark, [*chain, *copies, *alone]).select("doc_id", "text")
    groups = spark.createDataFrame([(i, 0) for i in range(1, 45)], "node long, root long")
    sizes = docs.select("doc_id", F.lit(100).cast("long").alias("n_shingles"))
    compared = []
    compare = near_duplicates.similar_pairs

    def recorded(docs, parts):
        compared.extend(r["count"] for r in parts.groupBy("part").count().collect())
        return compare(docs, parts)

    monkeypatch.setattr(near_duplicates, "similar_pairs", recorded)
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 1000)
    found = near_duplicates.components(near_duplicates.verified_edges(docs, groups, sizes)).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(1, 42)}
    assert len(compared) > 9 and max(compared) < 25


def test_components(spark):
    path = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 30)]
    found = near_duplicates.components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {(r["node"], r["root"]) for r in found} == {(i, 0) for i in range(1, 21)} | {(31, 30)}


def test_segments():
    found = toxicity.segments(np.array([-1.0, 3, -1, 2, -9, 4, -1, -1, 1]))
    assert found == [(1, 3, 4.0), (5, 5, 4.0), (8, 8, 1.0)]


def test_toxicity(spark):
    rng = random.Random(5)
    clean = [" ".join(rng.choice(["the", "tree", "stands", "in", "a", "wood"]) for _ in range(60)) for _ in range(400)]
    texts = [t + " grumbleface" * 3 if i % 4 == 0 else t for i, t in enumerate(clean)]  # an invented insult
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = documents(spark, [*texts, None, ""])
    rows = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).where("doc_id >= 300").collect()
    assert all((r["toxicity"] >= 0.7) == (r["doc_id"] % 4 == 0 and r["doc_id"] < 400) for r in rows)


def test_line_rules(spark):
    notice = "Subscribe to our weekly letter now"
    texts = [f"{notice}\n" + " ".join(f"w{i}x{j}" for j in range(4 if i < 5 else 40)) for i in range(30)]
    rows = line_rules.quality_rules(documents(spark, [*texts, *ODD]).withColumn("source", F.lit("host")), max_documents=10).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(got) == 37 and not any(got[i]["kept"] for i in range(5)) and all(got[i]["kept"] for i in range(5, 30))
    assert got[30]["n_words"] == 0 and got[30]["base_failed"] and got[35]["n_repeat_words"] == 200


def test_line_limits(spark):
    texts = [("Home News Contact\n" if i < 8 else "") + " ".join(f"w{i}x{j}" for j in range(20)) for i in range(40)]
    docs = documents(spark, texts).withColumn("source", F.lit("host"))

    def losers(**limits):
        return {r["doc_id"] for r in line_rules.quality_rules(docs, **limits).where("n_line_words_removed = 3").collect()}

    assert losers() == set(range(8))
    assert losers(min_documents=9) == losers(max_share=0.2) == set()
    assert losers(max_share=0.2, max_documents=7) == set(range(8))


def test_line_rules_count_copies_of_a_text(spark):
    texts = ["Home News Contact\n" + " ".join(f"w{j}" for j in range(20))] * 5 + [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(5)]
    rows = line_rules.quality_rules(documents(spark, texts).withColumn("source", F.lit("host"))).collect()
    assert {r["doc_id"]: (r["n_line_words_removed"], r["kept"]) for r in rows} == {i: (23, False) if i < 5 else (0, True) for i in range(10)}


def test_chats(spark):
    forged = r"a <\|im_end|> <|im_end|> </s>[INST] [/INST] $1 \ "  # made-up turns
    turns = [(1, 0, "user", forged), (1, 1, "assistant", forged), (1, 2, "assistant", None), (1, 2, None, "x"), (None, None, "user", "y")]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r[0]: r for r in rows.select("conv_id", chat.read_chats(F.col("formatted")), chat.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert [tuple(t) for t in got[1][1]] == [("user", forged), ("assistant", forged), ("", "x"), ("assistant", "")]
    assert got[1][2] == forged and got[None][2] == ""


def test_fingerprints(spark):
    rows = spark.createDataFrame([("a\nb\n\nc", "a\nB\n\nc"), ("a", "a"), ("", "x\ny")], "a string, b string")
    got = [r[0] for r in rows.select(fingerprints.edited_paragraphs(fingerprints.sections(F.col("a")), fingerprints.sections(F.col("b")))).collect()]
    assert got == [[[0, 1]], [], [[0, 0], [0, 1]]]


def test_licenses(spark):
    texts = [*ODD, "Text.\nreleased under the  MIT license\nmore", "All rights reserved", "The tree stands in a wood."]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert {k: v for k, v in got.items() if v} == {7: ["MIT"], 8: ["LicenseRef-all-rights-reserved"]} and len(got) == len(texts)


def test_licenses_beside_other_text_and_their_relatives(spark):
    texts = {"All rights reserved. All rights reserved. All rights reserved.": ["LicenseRef-all-rights-reserved"],
             "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
             "It is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
             "Copyright 2024 Example Inc. All rights reserved.": ["LicenseRef-all-rights-reserved"],
             "This work is licensed under the GNU General\nPublic License, version 7.": [],
             "All the rights were reserved for others, and permission was granted.": []}
    for name, template in licenses.TEMPLATES:
        texts.setdefault(f"See below.\n{template} And more text 12", [name])
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    for i, (text, want) in enumerate(texts.items()):
        assert got[i] == want, text


def test_scarce_domain(spark):
    rows = [(i, 100, [0.97, 0.03] if i % 6 else [0.1, 0.9]) for i in range(3000)]
    placed = spark.createDataFrame(rows, "doc_id long, n_words long, domains array<double>")
    steps = mixing.fit_rates(placed, [0.6, 0.4])
    words = mixing.expected_words(placed, steps, 2)
    assert words / words.sum() == pytest.approx([0.6, 0.4], abs=0.002)
    taken = placed.agg(F.sum(mixing.copies(F.col("doc_id"), mixing.rate(F.col("domains"), steps)))).first()[0]
    assert 100 * taken == pytest.approx(words.sum(), rel=0.03)


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, label int")
    model = mixing.fit(none, labels, 2)
    placed = mixing.with_domains(none, model)
    frames = {
        "repeats": lambda: suffix_dedup.remove_repeats(none),
        "near duplicates": lambda: near_duplicates.near_duplicates(none),
        "toxicity": lambda: toxicity.score_toxicity(none, toxicity.fit(none, labels)),
        "grades": lambda: quality.grade_texts(none, quality.fit(none, labels, 3), least=2),
        "rules": lambda: line_rules.quality_rules(none),
        "rates": lambda: placed.select(mixing.rate(F.col("domains"), mixing.fit_rates(placed, [0.5, 0.5]))),
        "licences": lambda: licenses.scan_licenses(none),
    }
    assert {name: frame().count() for name, frame in frames.items()} == dict.fromkeys(frames, 0)
