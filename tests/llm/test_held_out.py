"""Learnt scores against labels that the models never saw, counts against plain ones, and the pipeline's stages."""

import collections
import re

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakehop.llm import line_rules, queries


def labels(data_dir, column):
    return dict(duckdb.sql(f"SELECT doc_id, max({column}) FROM read_parquet('{data_dir}/labels.parquet') WHERE {column} IS NOT NULL GROUP BY doc_id").fetchall())


def share_in_order(scored):
    """How often a row of label 1 has a greater score than one of label 0, ties counting half."""
    yes, no = [s for s, label in scored if label], [s for s, label in scored if not label]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_few_toxic_labels_rank_held_out_texts(spark, sf001):
    toxic = labels(sf001, "toxic")
    rows = queries.toxicity_scores(spark, sf001).where("held_out").collect()
    assert share_in_order([(r["score"], toxic[r["doc_id"]]) for r in rows if r["doc_id"] in toxic]) > 0.8
    assert not any(r["predicted"] and not toxic.get(r["doc_id"], 1) for r in rows)


def test_quality_grades_rank_held_out_texts(spark, sf001):
    good = labels(sf001, "quality")
    rows = queries.quality_grades(spark, sf001).where("held_out").collect()
    assert share_in_order([(r["expected_grade"], good[r["doc_id"]]) for r in rows if r["doc_id"] in good]) > 0.9


def plain_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, one by one."""
    text, word = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words, seen, repeated = word.findall(text), set(), 0
    for line in text.split("\n"):
        repeated += line in seen and bool(word.search(line))
        seen.add(line)
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_line_rules_count_like_a_plain_version(spark, odd):
    docs = queries.documents(spark, odd)
    texts = collections.defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        texts[r["doc_id"]].append(plain_counts(r["text"]))
    found = collections.defaultdict(list)
    for r in line_rules.quality_rules(docs).collect():
        found[r["doc_id"]].append(tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in texts.items()}


@pytest.mark.parametrize("rows", [0, 60])
def test_mix_keeps_columns_of_any_name(spark, tmp_path, rows):
    """Texts made up for the test: English ones are good, and every fourth is poor."""
    texts = [(i, ["the cat sat on the mat", "## $$ %% ##"][i % 4 == 0], "en", "own", "own", "own", "own") for i in range(rows)]
    docs = spark.createDataFrame([*texts, (1000, None, None, "own", "own", "own", "own"), (1001, "", "en", "own", "own", "own", "own")],
                                 "doc_id long, text string, lang string, n_words string, domains string, copy string, label string")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(rows)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    mixed = corpus_pipeline.mix_domains(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    assert mixed.where("n_words != 'own' or domains != 'own' or copy != 'own' or label != 'own'").count() == 0
    assert mixed.join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0


def test_toxic_stage_keeps_clean_and_missing_texts(spark, sf001):
    docs = queries.documents(spark, sf001)
    missing = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(None).cast("string")})
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(missing), sf001)
    toxic = labels(sf001, "toxic")
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns and -1 in ids
    clean = [i for i, label in toxic.items() if not label]
    assert sum(i in ids for i in clean) >= 0.99 * len(clean)
