"""Common phrases against a plain count of every word sequence."""

import random
import re
from collections import Counter, defaultdict

from cabcast.llm import phrases


def _plainly(rows, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        known = counts[lang or "und"]
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            known[()] += len(words)
            known.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in frequent.items():
            if len(p) == 2 and any(2 * b >= a and p in (q[:2], q[1:]) for q, b in frequent.items() if len(q) == 3):
                continue
            score, k = min((1000000 * a * a // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, known[()], -score))
    return sorted(result)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    # Made-up texts with words that hold odd signs, over many small shards.
    rnd = random.Random(3)
    words = ["a", "The", "b", "of", "é", "C d", "x\x01", "zz", "c\xa0d"]
    text = lambda: "".join(rnd.choice(words) + rnd.choice([" ", "  ", "\t", " ", ". ", "\n", " "]) for _ in range(rnd.randint(0, 300)))
    rows = [(rnd.choice(["en", "de", None]), text()) for _ in range(60)] + [(None, None), ("en", ""), ("fr", "one word")]
    rows += rows[:5]
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4).selectExpr("*", "1 as count", "2 as phrase")
    for top in (2000, 40):
        found = sorted(map(tuple, phrases.collocations(docs, top=top).collect()))
        assert found == _plainly(rows, top)
    assert len({lang for lang, *_ in found}) == 3


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
