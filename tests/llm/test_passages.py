"""Repeated word passages against a plain scan of all windows; the rows are made up."""

import random

from lakehop.llm import passage_dedup


def plain(texts):
    """What is left of each text when every window seen before is cut."""
    seen, kept = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - passage_dedup.WINDOW + 1):
            window = tuple(words[start:start + passage_dedup.WINDOW])
            if window in seen:
                gone[start:start + passage_dedup.WINDOW] = [True] * passage_dedup.WINDOW
            seen.add(window)
        kept[i] = b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return kept


def test_automaton_finds_first_ends():
    rng = random.Random(4)
    texts = [[rng.randrange(3) for _ in range(rng.randrange(30))] for _ in range(40)]
    automaton, ends, place = passage_dedup.SuffixAutomaton(), {}, 0
    for words in texts:
        automaton.add(words, place)
        for i in range(4, len(words) + 1):
            ends.setdefault(tuple(words[i - 4:i]), place + i - 1)
        place += len(words)
    strange = [rng.randrange(4) for _ in range(500)]
    found = list(automaton.matches(strange, 4))
    assert found == [ends.get(tuple(strange[i - 3:i + 1]), -1) if i >= 3 else -1 for i in range(len(strange))]


def test_repeated_passages(spark):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passage = [rng.choice(words) for _ in range(70)]
    texts = [None, "", " \n\t", "one", "\x85 　 x", "same words again " * 30, "a b " * 13, "a b " * 13]
    for i in range(120):
        around = [[rng.choice(words) for _ in range(rng.randrange(40))] for _ in range(2)]
        cut = passage[rng.randrange(20):rng.randrange(30, 71)] if i % 3 else passage
        texts.append(rng.choice(["\n", "  ", " "]).join(around[0] + cut + around[1]))
    texts += texts[8:20]
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept_text string, n_words long").repartition(5)
    rows = passage_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: r["kept_text"] for r in rows} == plain(texts)
    assert all(r["n_words"] == r["doc_id"] for r in rows)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(50)))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text)], schema)
    assert [r["kept_text"] for r in passage_dedup.remove_repeated_passages(rows).collect()] == [text] * 3
