"""Repeated lines, collocations and ranked search against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from wholesail.llm import jobs
from wholesail.llm.blocks import pack, unpack
from wholesail.llm.phrases import find_collocations, kept_by_summary
from wholesail.llm.repeated_lines import REPEATED_LINES_SQL, drop_repeated_lines
from wholesail.llm.text_search import search_texts

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shard():
    return F.pmod(F.xxhash64("text"), F.lit(3))


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------------ repeated lines

def test_lines_equal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duckdb.connect()
        con.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        want = con.sql(REPEATED_LINES_SQL).fetchall()
        assert sorted(map(tuple, jobs.unrepeated_lines(spark, folder).collect())) == sorted(want)


def test_lines_of_odd_rows(spark):
    footer = "All rights reserved"
    rows = [(3, f"one\n  {footer.upper()}\t\ntwo\n{footer}", "x"), (1, f"{footer}\n{footer}\n", None), (2, None, None), (4, "", "y"),
            (5, "short\nshort", None), (6, "short", None), (None, f"{footer}\nno id", None), (7, f"{footer}\na", None),
            (7, f"{footer}\na", None), (7, f"b\n{footer}", None), (8, "Ünïcode line\x0b", None), (9, "ünïcode line", None)]
    found = drop_repeated_lines(table(spark, rows, "doc_id long, text string, row string")).collect()
    kept = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found)
    assert kept == Counter([(3, "one\ntwo", 4, 2), (1, f"{footer}\n{footer}\n", 3, 0), (2, "", 1, 0), (4, "", 1, 0),
                            (5, "short\nshort", 2, 0), (6, "short", 1, 0), (None, "no id", 2, 1), (7, "a", 2, 1), (7, "a", 2, 1),
                            (7, "b", 2, 1), (8, "Ünïcode line\x0b", 1, 0), (9, "ünïcode line", 1, 0)])


def test_lines_over_a_threshold_and_of_no_rows(spark):
    rows = [(n, "in three documents\nin two documents!" if n < 2 else "in three documents") for n in range(3)]
    docs = table(spark, rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, max_docs=2).collect()}
    assert found == {0: "in three documents\nin two documents!", 1: "in two documents!", 2: ""}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_long_text_with_many_repeated_lines(spark):
    lines = [f"line number {n} of the text" for n in range(20_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    found = {r.doc_id: (r.n_dropped, hashlib.sha256(r.text.encode()).digest())
             for r in drop_repeated_lines(table(spark, rows, "doc_id long, text string")).collect()}
    assert found[2] == (10_000, hashlib.sha256("\n".join(lines[1::2]).encode()).digest())


# ------------------------------------------------------------------ phrases

def plain_collocations(rows, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", (text or "").translate(A_TO_Z)):
            own = [w for w in re.split(r"[ \t]", piece) if w]
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + n]) for n in range(1, 6) for i in range(len(own) - n + 1))
    found = []
    for lang, seen in counts.items():
        phrases = {p: n for p, n in seen.items() if len(p) > 1 and n >= min_count}
        inside = {p[i:i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if a >= seen[p[i:i + n]]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, rank, p.decode(), -a, first, rest, words[lang], -score)
                  for rank, (score, a, p, first, rest) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("min_count, top", [(2, 50), (5, 2000)])
def test_collocations_equal_a_plain_count(spark, min_count, top):
    dice = random.Random(4)
    words = ["New", "york", "city", "ÉTÉ", "été", "a", "b-c", "of", "the"]
    rows = [("".join(dice.choice(words) + dice.choice(["  ", " ", "\t", " ", ", ", ".\n", "\r"]) for _ in range(dice.randrange(60))),
             dice.choice(["en", "fr", None]), "en") for _ in range(120)]
    rows += [(None, "en", "x"), ("", None, "x"), ("new york city", "en", "x"), ("new york city", "en", "x"), ("a " * 3000, "long", "x")]
    docs = table(spark, rows, "text string, lang string, phrase string")
    found = find_collocations(docs, shard(), min_count, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations([r[:2] for r in rows], min_count, top)
    assert find_collocations(docs.limit(0), shard()).count() == 0


def test_summaries_keep_every_frequent_key():
    dice = random.Random(1)
    every = [min(int(dice.paretovariate(0.5)), 10**9) for _ in range(30_000)]
    blocks = []
    for start in range(0, len(every), 1000):
        part = sorted(Counter(every[start:start + 1000]).items())
        blocks.append(pack(key=[k for k, _ in part], n=[n for _, n in part]))
    kept = kept_by_summary(blocks, len(every), 100, together=1)
    frequent = {k for k, n in Counter(every).items() if n >= 100}
    assert frequent <= set(kept.tolist()) and len(kept) <= len(every) // 100 + 1


def test_blocks_give_back_their_numbers():
    numbers = [-2**63, -5, 0, 1, 2**63 - 1]
    assert [c.tolist() for c in unpack(pack(key=numbers, n=numbers[::-1]))] == [numbers, numbers[::-1]]
    assert [len(c) for c in unpack(pack(key=[], n=[]))] == [0, 0]


# ------------------------------------------------------------------ search

def plain_search(docs, queries, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))

    counted = [(key, Counter(terms(text))) for key, text in docs]
    with_terms, every = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for key, text in queries:
        asked[key].update(terms(text))
    found = []
    for query, own in asked.items():
        ranked = []
        for key, c in counted:
            length = 50 + 50 * c.total() * with_terms // every
            score = sum(math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holders[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in own if t in c)
            if score:
                ranked.append((-score, key))
        found += [(query, rank, key, -score) for rank, (score, key) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_search_equals_scoring_everything(spark, k):
    dice = random.Random(k)
    words = [f"w{int(dice.paretovariate(0.6))}" for _ in range(300)] + ["Äpfel", "äpfel", "x_y", "9"]
    rows = [(n, " ".join(dice.choices(words, k=dice.randrange(1, 40))), n) for n in range(400)]
    rows += [(n + 1000, rows[3][1], 0) for n in range(30)] + [(5000, None, 0), (5001, "", 0), (5002, "- _", 0), (5003, "w1 " * 5000, 0)]
    rows += [rows[3]]  # a row twice is two documents
    queries = [(n, " ".join(dice.choices(words, k=dice.randrange(1, 25))), "x") for n in range(20)]
    queries += [(50, None, "x"), (51, "nowhere", "x"), (52, rows[3][1], "x"), (52, "w1 w2", "x")]
    docs, asked = table(spark, rows, "doc_id long, text string, rank long"), table(spark, queries, "item_id int, text string, score string")
    found = search_texts(docs, asked, shard(), k)
    assert sorted(map(tuple, found.collect())) == plain_search([r[:2] for r in rows], [q[:2] for q in queries], k)
    assert search_texts(docs.limit(0), asked, shard()).count() == 0
    assert search_texts(docs, asked.limit(0), shard()).count() == 0
