"""Text operators against plain Python on small, odd rows made up here."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import pytest
import regex
from tokenizers import Tokenizer

from postpulse.llm import licenses, packing, personal_data, quality, sentencepiece_words, sharding
from postpulse.llm.tokens import document_ids, token_ids, tokenizer_definition

TEXTS = [
    None, "", "   ", "one", "a b c a b c", "x\ny\nx\n\n \nx", "naïve été 日本語 \U0001f600 test", "word " * 400, "é" * 3000,
    "Licensed under the Apache License, Version 2.0.\nMIT License mit license", "CC BY-NC 4.0 and GNU General Public License",
    "mail a.b@c.de_f@g.hi, 1.2.3.4 and 1.2.3.400, card 4111 1111 1111 1111 or 4111111111111112, +1 (664) 555-5990",
    "IBAN DE89 3704 0044 0532 0130 00 x GB82WEST12345698765432, account 123456789, id 123456789", "<|endoftext|> ▁ it's  a\t\ttab",
    "a b c a b c",
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry the names that the operators use inside.
    rows = [(i, t, "a", 1.0, None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, kept double, document string").cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(spark, docs):
    got = {r.doc_id: r for r in quality.judge(docs).select("document.doc_id", *quality.MEASURES, "base_failed", "kept").collect()}
    for i, text in enumerate(TEXTS):
        w = words_of(text)
        triples = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        covered = {k + d for k, t in enumerate(triples) if triples.count(t) > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in quality.MEASURES[:5]) == want, text
        assert got[i].base_failed and not got[i].kept
        # The rules' own measures, word by word.
        plain = sum(bool(regex.fullmatch(r"\p{L}[\p{L}\p{M}]*[.,;:!?]?", x)) for x in w)
        upper = sum(len(regex.findall(r"\p{Lu}", x)) > 1 and not regex.search(r"\p{Ll}", x) for x in w)
        marks = len(regex.findall(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]", text or ""))
        windows = sum(len(set(w[k : k + 50])) for k in range(0, len(w), 50))
        assert (got[i].n_plain_words, got[i].n_upper_words, got[i].n_marks, got[i].n_window_words) == (plain, upper, marks, windows), text
    assert quality.keep_good(docs.limit(0)).columns == docs.columns


def good_by(model, rules, votes):
    return model.prior_log_odds + sum(model.log_odds[r][v] for r, v in zip(rules, votes)) > 0


def test_agreed_damage_goes_and_clean_texts_stay():
    rules = ["symbols", "marks", "repeats", "variety"]
    patterns = [((1, 1, 1, 1), 900), ((-1, -1, 1, 1), 60), ((1, 1, -1, -1), 40), ((1, 0, 1, 1), 30)]
    for share in (1, 1000):
        model = quality.fit_votes([(votes, n * share) for votes, n in patterns], rules)
        assert [good_by(model, rules, votes) for votes, _ in patterns] == [True, False, False, True]
    clean = quality.fit_votes([((1, 1, 1, 1), 5000)], rules)
    assert good_by(clean, rules, (1, 1, 1, 1)) and good_by(quality.fit_votes([], rules), rules, (1, 1, 1, 1))


def test_a_noisy_rule_loses_its_say():
    rng = random.Random(9)
    rules, votes, truth = ["a", "b", "c", "noisy", "blind"], [], []
    for _ in range(4000):
        good = rng.random() < 0.85
        sure = lambda right: (1 if good else -1) if rng.random() < right else (-1 if good else 1)
        # Three rules are right nearly always; one cries out at random, one never votes.
        votes.append((sure(0.98), sure(0.95), sure(0.95), rng.choice([-1, 1, 1]), 0))
        truth.append(good)
    model = quality.fit_votes(list(Counter(votes).items()), rules)
    assert max(abs(model.log_odds["noisy"][v]) for v in (-1, 1)) < 0.3
    assert good_by(model, rules, (1, 1, 1, -1, 0)) and not good_by(model, rules, (-1, -1, -1, 1, 0))
    right = sum(good_by(model, rules, v) == t for v, t in zip(votes, truth)) / len(truth)
    any_bad = sum((-1 not in v) == t for v, t in zip(votes, truth)) / len(truth)
    assert right > 0.98 > 0.75 > any_bad


def test_verdicts_on_labelled_documents(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    judged = quality.judge(read("documents"), carry="doc_id").filter("NOT base_failed")
    rows = judged.selectExpr("document.doc_id", "kept", "exists(array(votes.*), v -> v = -1) AS accused").join(read("labels"), "doc_id").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert good and bad
    assert sum(r.kept for r in good) >= 0.98 * len(good) and sum(r.kept for r in bad) <= 0.02 * len(bad)


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.scan(docs).selectExpr("document.doc_id", "n_words", "spans").collect()}
    assert set(got) == set(range(len(TEXTS)))
    names = lambda i: sorted((s["first"], s.label) for s in got[i].spans if s.exact)
    assert names(9) == [(3, "apache"), (8, "mit"), (10, "mit")]
    assert names(10) == [(0, "cc-by"), (6, "gpl")]
    assert got[0].n_words == 0 and not got[0].spans
    assert "apache-work" in {s.label for s in got[9].spans}


def test_license_names_equal_brute_force(spark):
    rng = random.Random(8)
    # Words of the names, some of them joined by signs or letters that don't part words.
    parts = ["GNU", "general", "Public", "license", "apache", "cc", "BY", "mit", "x", "by\u00a0", "é"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", "", "\x7f"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    texts += [" ".join(rng.choices(list(licenses.NAMES), k=rng.randrange(30))) for _ in range(20)] + ["mit license " * 5000, "", None]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).selectExpr("document.doc_id", "n_words", "spans").collect()}
    found = 0
    for i, text in enumerate(texts):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = sorted((at, label) for name, label in licenses.NAMES.items() for at in range(len(words)) if words[at : at + len(name.split())] == name.split())
        assert got[i].n_words == len(words)
        assert sorted((s["first"], s.label) for s in got[i].spans if s.exact) == want
        found += len(want)
    assert found > 5000


def test_notices_name_their_own_license(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        "Licensed under CC BY-NC-SA 4.0.": {"cc-by", "cc-by-nc-sa"},
        "licensed under the GNU General Public License, version 3.": {"gpl", "gpl-work"},
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": {"lgpl", "lgpl-notice"},
        "Released under the GNU Affero General Public License v3": {"agpl"},
        "# SPDX-License-Identifier: LGPL-2.1-only": {"spdx-lgpl"},
        "SPDX-License-Identifier: CC0-1.0": {"spdx-cc0", "cc0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl", "mpl-notice"},
        "made available under the terms of the Eclipse Public License 2.0": {"epl"},
        "This is free and unencumbered software, released into the public domain.": {"unlicense-notice"},
        "a license identifier for the public domain, in the terms of the general public": set(),
        "to any person " * 20: set(),
        "reserved rights " * 3 + "all rights": set(),
        "obtaining a copy of this software free of charge to any person permission is hereby granted": set(),
        "word " * 50 + "Permission is hereby granted, free of charge, to any person getting a copy of this software and the associated documentation files": {"mit-notice"},
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.spans for r in licenses.scan(frame).select("document.doc_id", "spans").collect()}
    assert {t: {s.label for s in got[i]} for i, t in enumerate(texts)} == texts
    assert [s["first"] for s in got[len(texts) - 1]] == [50]


def test_personal_data(docs):
    found = {r.document.doc_id: r for r in personal_data.find(docs).collect()}
    spans = lambda i, kind: [TEXTS[i][s.start : s.end] for s in found[i][kind]]
    assert spans(11, "email") == ["a.b@c.de", "_f@g.hi"]
    assert spans(11, "ip") == ["1.2.3.4"] and spans(11, "card") == ["4111 1111 1111 1111"] and spans(11, "phone") == ["+1 (664) 555-5990"]
    assert spans(12, "iban") == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    assert [s.start for s in found[12]["account"]] == [TEXTS[12].index("account") + 8]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[11] == "mail <email><email>, <ip> and 1.2.3.400, card <card> or 4111111111111112, <phone>"
    assert clean[0] is None and clean[6] == TEXTS[6]


def test_personal_data_beside_other_data(spark):
    # Made-up accounts.
    texts = ["ES91 2100 0418 4502 0005 1332 BIC CAIXESBB, BE68 5390 0754 7034 EUR", "account 123456789, 987654321 and 123123123, order 123456789"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(frame).collect()}
    assert clean == {0: "<iban> BIC CAIXESBB, <iban> EUR", 1: "account <account>, <account> and <account>, order 123456789"}


def base_spans(text):
    """The fixed forms as plain patterns, checked one match at a time."""
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (form, sure) in forms.items() for m in re.finditer(form, text) if sure(m[0]))


def test_base_spans_equal_plain_patterns(spark):
    # Strings put together at random, not real data.
    rng = random.Random(8)
    parts = ["a", "é", "😀", "@", ".", "-", " ", "+", "(", ")", "1", "23", "4111111111111111", "255", "4111 1111", "x.y", "b@c.de", "1.2.3.4", "+49 30 1234567", "order ", "\n", "tel "]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.spans for r in personal_data.find(frame, carry="doc_id").select("document.doc_id", personal_data.listed(personal_data.BASE).alias("spans")).collect()}
    assert got == {i: base_spans(t) for i, t in enumerate(texts)}


def test_personal_data_in_very_long_texts(spark):
    # Made-up addresses, as many as a mailing list holds.
    texts = ["a@b" + ".c" * 100_000, "".join(f"user{i}@mail.org, é" for i in range(100_000)), "1." * 100_000, "+1" + " 2" * 100_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    started = time.monotonic()
    clean = {r.doc_id: r.text for r in personal_data.redact(frame).collect()}
    assert time.monotonic() - started < 60
    assert clean[0] == "<email>" and clean[1] == "<email>, é" * 100_000


def test_words_nearby_raise_and_lower_the_score(spark):
    # Made-up numbers and dates.
    texts = ["passport 123456789", "invoice, account 123456789", "born 1.2.1990", "on 1.2.1990", "call +49 30 1234567", "order +49 30 1234567"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.document.doc_id: [s.score for k in personal_data.KINDS for s in r[k]] for r in personal_data.find(frame).collect()}
    assert found == {0: [0.7], 1: [], 2: [0.7], 3: [], 4: [1.0], 5: [0.5]}


def test_sentencepiece_words_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    model = sentencepiece_words.model_bytes()
    texts = [t or "" for t in TEXTS]
    vocab = sentencepiece_words.Vocabulary(model)
    ids = vocab.encode(texts)
    assert ids == SentencePieceProcessor(model_proto=model).encode(texts)
    assert [vocab.decode(i) for i in ids] == [t.replace("▁", " ") for t in texts]


@pytest.fixture(scope="module")
def plain_ids():
    """The ids of a text by the tokenizers library, from the same vocabulary."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return lambda text: library.encode(text, add_special_tokens=False).ids


def test_token_ids_equal_the_library(plain_ids):
    spaces = ["a" + " " * 1_200_000 + "b", "\n" * 600_000, "x\u3000" + "\t " * 300_000 + "\n'll y", "word  " * 100_000]
    for text in [t or "" for t in TEXTS] + spaces:
        assert token_ids(text, tokenizer_definition()).tolist() == plain_ids(text), text[:20]


@pytest.fixture(scope="module")
def library_ids():
    """The ids of a text by the tokenizers library as it is by default."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: library.encode(text, add_special_tokens=False).ids


def test_document_ids_equal_the_default_library(library_ids):
    for text in [t or "" for t in TEXTS] + ["a <|endoftext|><|endoftext|>  b", "x" + " " * 600_000 + "<|endoftext|> y"]:
        assert document_ids(text, tokenizer_definition()).tolist() == library_ids(text), text[:20]


def test_packing_holds_every_id_once(docs, library_ids):
    definition = tokenizer_definition()
    rows = packing.pack(docs.repartition(2), definition).collect()
    for i, text in enumerate(TEXTS):
        ids = [*library_ids(text or ""), 0]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[at : at + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in windows.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.CAPACITY


def test_differencing_balances_windows():
    lengths = [(k * 37) % 200 + 1 for k in range(300)]
    windows = packing.balance(lengths, 1024)
    assert sorted(i for w in windows for i in w) == list(range(300))
    assert len(windows) <= -(-sum(lengths) // 1024) + 1


def test_shards_grow_only_into_the_new_one(spark):
    rows = spark.range(3000).selectExpr("if(id % 7 = 0, null, id div 2) AS k", "id")
    shard = lambda n: sharding.rendezvous(rows.k, [1.0] * n)
    placed = sharding.with_slots(rows.select("k", "id", shard(6).alias("shard"), shard(7).alias("grown")), "shard", ["k", "id"], 16).collect()
    assert len(placed) == 3000 and all(r.grown in (r.shard, 6) for r in placed)
    for s in range(6):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    assert len({(r.k, r.shard) for r in placed}) == len({r.k for r in placed})


def test_digest_is_of_code_points(docs):
    spans = personal_data.find(docs.filter("doc_id = 11")).select(personal_data.listed(personal_data.BASE)).first()[0]
    assert hashlib.sha256(spans.encode()).hexdigest() and spans.startswith("email:5:13,email:13:20,ip:22:29")
