"""Phrase counts and scores against a plain count of all n-grams; the texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lakehop.llm import collocations
from lakehop.llm.hashbits import WIDTH


def plain(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if 100 * a >= 80 * count[p[i:i + size]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations(spark):
    rng = random.Random(6)
    words = ["the", "The", "of", "é", "É", "new", "york", "city", "x\x85y", "\U0001f600", "漢字"]
    texts = [(None, "en"), ("", None), (" .,\n", "en"), ("\x0bone\ttwo", None), ("new york city " * 300, "en")]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(rng.randrange(60)))
        texts.append((text + " new york city", rng.choice(["en", "en", "fr", None])))
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in texts], "text string, lang string, phrase string, n long").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs, least=12).collect())) == plain(texts, 12, 2000)
    assert sorted(map(tuple, collocations.collocations(docs, least=3, top=7).collect())) == plain(texts, 3, 7)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_task_sends_each_phrase_once(monkeypatch):
    def shard(phrases):
        return pa.RecordBatch.from_pylist([{"lang": "en", "length": 2, "phrase": p, "n": 3} for p in phrases])

    shards = [shard(["a b", "b c"]), shard(["b c", "c d"]), shard(["b c"])]
    assert sorted(tuple(r.values()) for b in collocations.summed(iter(shards)) for r in b.to_pylist()) == [
        ("en", 2, "a b", 3), ("en", 2, "b c", 9), ("en", 2, "c d", 3)]
    monkeypatch.setattr(collocations, "SENT_ROWS", 3)
    sent = Counter()
    for batch in collocations.summed(iter(shards)):
        for row in batch.to_pylist():
            sent[row["phrase"]] += row["n"]
    assert sent == {"a b": 3, "b c": 9, "c d": 3}


def test_sent_counts_do_not_grow_with_the_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = cores * 6
    rows = spark.range(0, parts, 1, parts).selectExpr("'new york city' as text", "1L as hash", "'en' as lang")
    everything = spark.sparkContext.broadcast(np.full(WIDTH // 8, 255, np.uint8))
    sent = [r["n"] for r in collocations.sent_counts(rows, everything).where("phrase = 'new york'").collect()]
    assert len(sent) <= cores and sum(sent) == parts
