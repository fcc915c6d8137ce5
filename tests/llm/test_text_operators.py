"""Operators that work text by text, against plain versions and on held-out data."""

import hashlib
import os
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wholesail.llm import arrow_text, language_id, packing, personal_data, piece_encoding, secret_scan
from wholesail.llm.jobs import tokenizer_file
from wholesail.llm.spans import Span, apart, blank_out

#: Odd rows that every operator has to take.
ODD_TEXTS = [None, "", "   ", "...", "42", "a", "word " * 30_000, "日本語 🙂 x", "same text here", "same text here"]


def rows(spark, texts, **more):
    columns = ", ".join(f"{k} {v[0]}" for k, v in more.items())
    return spark.createDataFrame([(i, t, *(v[1] for v in more.values())) for i, t in enumerate(texts)],
                                 "doc_id long, text string" + (", " + columns if columns else ""))


# --------------------------------------------------------------------------- words and chunks

def test_remembered_chunks_take_bounded_memory():
    asked = []

    def encode(chunks):
        asked.append(len(chunks))
        return [[int(c), len(c)] for c in chunks]

    held = arrow_text.Remembered(encode, limit=10_000)
    distinct = pa.array([str(n) for n in range(20_000)], pa.large_string())
    for _ in range(2):
        ids, lengths = held.ids(np.array([19_999, 7, 7]), distinct)
        assert ids.tolist() == [19_999, 5, 7, 1, 7, 1] and lengths.tolist() == [2, 2, 2]
        assert max(asked) <= arrow_text.ENCODED_AT_ONCE and len(held.chunks) <= 10_000


def test_frequent_chunks_are_not_forgotten():
    asked = Counter()

    def encode(chunks):
        asked.update(chunks)
        return [[int(c)] for c in chunks]

    held = arrow_text.Remembered(encode, limit=1000)
    for batch in range(20):
        numbers = [*range(100), *range(1000 * (batch + 1), 1000 * (batch + 1) + 300)]
        ids, _ = held.ids(np.arange(400), pa.array([str(n) for n in numbers], pa.large_string()))
        assert ids.tolist() == numbers
    assert set(asked.values()) == {1}


@lru_cache
def _byte_tokenizer():
    return packing.ByteTokenizer(tokenizer_file("byte_bpe_50k.json").decode())


@given(st.lists(st.one_of(st.text("aB1 .,'!\n|<>é", max_size=12), st.sampled_from(["it's.", "a<|endoftext|>.b", "x.'s", "3.5,7"]))))
@settings(max_examples=200, deadline=None)
def test_texts_cut_at_signs_have_the_ids_of_whole_texts(texts):
    tokenizer = _byte_tokenizer()
    ids, firsts = tokenizer.encode(pa.array(texts, pa.string()))
    whole = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:])] == whole


@given(st.lists(st.text("aB\t\n  é", max_size=12)))
@settings(max_examples=200, deadline=None)
def test_words_and_chunks_match_plain_splitting(texts):
    array = pa.array(texts, pa.string())
    firsts, codes, distinct = arrow_text.words(array)
    lowered = [re.findall(r"[^\x20\x09-\x0D]+", t.replace("B", "b")) for t in texts]
    assert [[distinct[c].as_py() for c in codes[a:b]] for a, b in zip(firsts[:-1], firsts[1:])] == lowered
    firsts, codes, distinct = arrow_text.chunks(array)
    assert ["".join(distinct[c].as_py() for c in codes[a:b]) for a, b in zip(firsts[:-1], firsts[1:])] == texts


# --------------------------------------------------------------------------- language identification

def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    profiles = language_id.learn_profiles(docs.where("doc_id % 2 = 0"))
    found = language_id.identify_languages(docs.where("doc_id % 2 = 1"), profiles).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    docs = rows(spark, ODD_TEXTS, score=("string", "kept apart"))
    profiles = language_id.learn_profiles(rows(spark, ["the cat and the dog"], lang=("string", "en")))
    found = {r.doc_id: r for r in language_id.identify_languages(docs, profiles).collect()}
    assert len(found) == len(ODD_TEXTS)
    assert [found[i].lang_pred for i in range(6)] == ["und"] * 5 + ["en"]
    assert found[8].score == found[9].score
    assert language_id.learn_profiles(rows(spark, ["no label"], lang=("string", None))) == {}
    assert language_id.identify_languages(docs.limit(0), profiles).count() == 0


def plain_ngrams(text):
    found = Counter()
    for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split():
        padded = f" {word} "
        found.update(padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
        found[" "] -= 2
    return +found


@pytest.mark.parametrize("part", [1, 5, 133, 1 << 20])
def test_long_texts_are_counted_like_short_ones(monkeypatch, part):
    text = "One twö, three-four 5 ÉTÉ  \n" * 50 + "unbroken" * 40 + " "
    monkeypatch.setattr(language_id, "PART", part)
    keys, counts = language_id.count_ngrams(text)
    grams = ["".join(chr(k >> 21 * i & 0x1FFFFF) for i in (2, 1, 0) if k >> 21 * i) for k in keys.tolist()]
    assert dict(zip(grams, counts.tolist())) == plain_ngrams(text)


# --------------------------------------------------------------------------- piece encoding

@pytest.fixture(scope="module")
def pieces():
    return piece_encoding.Encoder(tokenizer_file("piece_bpe_32k.model"))


@given(st.lists(st.text("aeth .,▁\t\n日🙂é<s>/", max_size=30), max_size=5))
@settings(max_examples=200, deadline=None)
def test_ids_equal_the_library_and_spans_cover_the_text(pieces, texts):
    ids, firsts, ends = pieces.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, firsts[:-1], firsts[1:]):
        assert ids[a:b].tolist() == pieces.original.encode(text)
        assert (np.diff(ends[a:b]) >= 0).all() and (a == b or ends[b - 1] == len(text.encode()))


def test_spans_equal_those_of_the_library(pieces):
    text = "The quick brown fox  jumps over it."
    _, _, ends = pieces.encode(pa.array([text]))
    assert ends.tolist() == [p.end for p in pieces.original.encode(text, return_type="proto").pieces]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_normalisation_follows_the_character_map(rule, squeeze):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True,
                                                    remove_extra_whitespaces=squeeze, escape_whitespaces=False)
    own = piece_encoding.Normalizer(library.serialized_model_proto())
    draw = random.Random(3)
    for _ in range(500):
        text = "".join(draw.choice("ab  \tＡ①ﬁé가ｶﾞ　½İ​\n") for _ in range(draw.randint(0, 12)))
        normal, origin = own.normalize(text)
        assert normal.decode() == library.normalize(text)
        assert len(origin) == len(normal) + 1 and (np.diff(origin) >= 0).all()


def test_round_trip_restores_odd_texts(spark, pieces):
    found = piece_encoding.round_trip_digests(rows(spark, ODD_TEXTS), tokenizer_file("piece_bpe_32k.model")).collect()
    for row, text in zip(sorted(found), ODD_TEXTS):
        text = text or ""
        ids = [*pieces.original.encode(text), pieces.original.eos_id()]
        assert row.n_tokens == len(ids) and row.bytes_covered == len(text.encode())
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoded = piece_encoding.encode_texts(rows(spark, ["a b", None]), tokenizer_file("piece_bpe_32k.model")).collect()
    assert [(r.ids, r.ends) for r in sorted(encoded)] == [(pieces.original.encode("a b"), [1, 3]), ([], [])]


# --------------------------------------------------------------------------- spans

def plain_spans(text, patterns, kinds):
    """What each pattern finds in a text by itself, by start and then kind."""
    found = [(m.start(), m.end(), kind) for kind, (pattern, flags, fits) in patterns.items()
             for m in re.finditer(pattern, text, flags) if fits(m)]
    return sorted(found, key=lambda s: (s[0], kinds.index(s[2])))


def digits(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 0, lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 0, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", 0, lambda m: 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0, lambda m: 9 <= len(digits(m)) <= 15),
}
SECRETS = {
    "assign": (r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A,
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 32),
}


@given(st.one_of(st.text("@.ab012345 _-+()é", max_size=40), st.lists(st.sampled_from(
    ["a@b.c", "@", ".", "127.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-0199", " ", "-", "x", "300", "0"])).map("".join)))
@settings(max_examples=1000, deadline=None)
def test_sure_personal_data_equals_plain_patterns(text):
    assert [tuple(s) for s in personal_data.sure_spans(text)] == plain_spans(text, PERSONAL, personal_data.KINDS)


# Keys, tokens and passwords here and below are made up for the tests.
@given(st.lists(st.sampled_from(["password", "Token", "API_KEY", "apikey", "=", ":", " ", "'", '"', "abcdefgh", "ſecret",
                                 "0123456789abcdef", "AKIA", "ABCD1234EFGH", ".", "\n"]), max_size=12).map("".join))
@settings(max_examples=1000, deadline=None)
def test_sure_secrets_equal_plain_patterns(text):
    assert [tuple(s) for s in secret_scan.sure_spans(text)] == plain_spans(text, SECRETS, secret_scan.KINDS)


@pytest.mark.parametrize("run", ["a" * 200_000, "1" * 200_000, "1." * 100_000, "a@" * 100_000, "f" * 31 + " ",
                                 "x=" * 50_000, 'k="' * 50_000,
                                 'key_secret="' + "change-me" * 20_000 + '!"', 'key_secret="' + "${a" * 50_000 + '"'])
def test_long_runs_take_no_quadratic_time(run):
    personal_data.sure_spans(run)
    personal_data.proposals(run)
    secret_scan.secret_spans(run)


def test_proposals_that_look_like_sure_spans_are_added(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(600):
        number = "".join(str(draw.randint(0, 9)) for _ in range(10))
        sure, other = f"call +1 ({number[:3]}) {number[3:6]}-{number[6:]} now", f"order {number} shipped"
        texts.append(f"{draw.choice([sure, other])} and {draw.choice([sure, other])}")
    detector = personal_data.train_detector(rows(spark, texts))
    assert "phone" in detector.thresholds
    # Sixteen digits are too many for the strict pattern, but format and context are those of a phone number.
    text = "call +1 (555) 010-019912345 now, order 5550100199 shipped"
    assert personal_data.sure_spans(text) == []
    assert [text[s.start:s.end] for s in detector.added(text, [])] == ["+1 (555) 010-019912345"]


def test_other_forms_of_personal_data_are_added(spark):
    # Names and numbers are made up for the test. A third of the contacts are in forms that no strict pattern finds.
    draw = random.Random(6)
    texts = []
    for _ in range(900):
        n = "".join(str(draw.randint(0, 9)) for _ in range(10))
        name = "".join(draw.choices("abcdefgh", k=6))
        texts.append(" and ".join(draw.choice([
            f"call +1 ({n[:3]}) {n[3:6]}-{n[6:]} now", f"write to {name}@{name[:4]}.example.org today", f"order {n} shipped",
            f"call ({n[:3]}) {n[3:6]}-{n[6:]} now", f"write to {name} (at) {name[:4]} (dot) org today", f"meet @ {name} tonight",
        ]) for _ in range(3)))
    detector = personal_data.train_detector(rows(spark, texts))
    text = "call (555) 010-0199 now, write to jane (at) host (dot) org, order 5550100199 shipped, meet @ noon"
    assert personal_data.sure_spans(text) == []
    assert [text[s.start:s.end] for s in detector.added(text, [])] == ["(555) 010-0199", "jane (at) host (dot) org"]


def test_every_document_teaches_personal_data(spark):
    # The number is made up. Each document has it once and teaches one other form of it.
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.lit("call +1 (555) 010-0199 now").alias("text"))
    found = personal_data.training_examples(docs)
    assert found.agg(F.sum("weight")).first()[0] == 42_000
    assert found.count() == 4


def test_personal_data_of_odd_rows(spark):
    docs = rows(spark, [*ODD_TEXTS, "write to a.b@example.com or +1 (555) 010-0199"], spans=("string", "kept apart"))
    detector = personal_data.train_detector(docs)
    found = sorted(personal_data.find_personal_data(docs, detector).collect())
    assert [r.spans for r in found] == [""] * len(ODD_TEXTS) + ["email:9:24,phone:28:45"]
    assert found[-1].base_sha256 == hashlib.sha256(b"email:9:24,phone:28:45").hexdigest()
    assert personal_data.find_personal_data(docs.limit(0), personal_data.train_detector(docs.limit(0))).count() == 0


def test_secrets_are_followed_through_names():
    text = ('base = "Tr0ub4dor-and-3x"\ndb_password = base\nuser_id = 12345678\ntitle = "Some long ordinary title"\n'
            'private_key: "kJ8s+Q2x/91Lmn"\nsecret_hint = "<your-secret>"\n')
    sure, every = secret_scan.secret_spans(text)
    assert sure == [] and [text[s.start:s.end] for s in every] == ["Tr0ub4dor-and-3x", "kJ8s+Q2x/91Lmn"]
    assert blank_out(text, every).startswith('base = "<assign>"\n')


@pytest.mark.parametrize("literal", ["k<9T!vq2#Lw@8zRb", "Qxxx7!pd@4Zr&mK2", "a{{9T!vq2#Lw@8zR", "T${9!vq2#Lw@8zRb",
                                     "postgres://shop:k9T!vq2L@db.example.com/shop", "your-k9T!vq2#Lw@8"])
def test_secrets_may_hold_parts_of_placeholders(literal):
    text = f'db_password = "{literal}"'
    assert [text[s.start:s.end] for s in secret_scan.assigned_spans(text)] == [literal]


@pytest.mark.parametrize("literal", ["<your-secret>", "<Password 1>", "your_api_key_here", "YOUR-SECRET-TOKEN", "example password",
                                     "change-me-password", "xxxxxxxxxxxx", "************", "${DB_PASSWORD}",
                                     "{{ vault.db_password }}", "Bearer ${API_TOKEN}"])
def test_placeholders_are_no_secrets(literal):
    assert secret_scan.assigned_spans(f'db_password = "{literal}"') == []


def test_secrets_of_odd_rows(spark):
    docs = rows(spark, [*ODD_TEXTS, 'token = "0123456789abcdef"'], n_hex=("string", "kept apart"))
    assert [r.spans for r in sorted(secret_scan.find_secrets(docs).collect())] == [""] * len(ODD_TEXTS) + ["assign:0:25"]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


@given(*[st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), max_size=8)] * 2)
def test_apart_keeps_spans_without_overlap(left, right):
    spans, taken = ([Span(a, a + n, "k") for a, n in x] for x in (left, right))
    assert apart(spans, taken) == [s for s in spans if not any(s.start < t.end and t.start < s.end for t in taken)]
