"""Licences, pseudonyms, byte-pair encoding and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from playlens.llm import bpe, jobs, licenses, pseudonyms, repeats


def test_automata_follow_the_markup():
    a = licenses.Automaton("grant <<beginOptional>>free <<beginOptional>>of<<endOptional>> charge<<endOptional>> to <<var;words=1-2>> users")
    at = lambda text: a.longest(text.encode().split(), 0)
    assert at("grant to all users") == 4
    assert at("grant free charge to all users") == 6
    assert at("grant free of charge to all the users now") == 8
    assert at("grant free to all users") == 0  # half an optional region
    assert at("grant to users") == 0  # nothing in place of the replaceable words
    assert at("grant to all of the users") == 0
    assert at("grants to all users") == 0
    with pytest.raises(ValueError):
        licenses.Automaton("<<var;words=1-2>> users")


def test_license_phrases_match_a_plain_search(spark, data_root, documents):
    tables = f"{data_root}/odd"
    got = {r.doc_id: r for r in jobs.license_report(spark, tables).collect()}
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for row in spark.read.parquet(f"{tables}/documents.parquet").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        places = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p]
        r = got[row.doc_id]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({k for _, k in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert licenses.scan(documents([]), licenses.PHRASES).collect() == []


def test_notices_are_found(documents):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "released UNDER THE MIT LICENSE",
        "Licensed under CC BY-NC 4.0.",
        "the GNU General Public License, version 3.",
        "Copyright (c) 2024 A. Person. All rights reserved.",
        "apache licence",
        None,
    ]
    found = licenses.scan(documents(texts), licenses.NOTICES).orderBy("doc_id").collect()
    assert [[m.label for m in r.matches] for r in found] == [["apache-2.0"], ["mit"], ["cc-by-nc"], ["gpl-3.0"], ["copyright-notice"], [], []]


KEY = b"a key made up for this test"


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        image = [pseudonyms.permute(v, size, KEY, "t") for v in range(size)]
        assert sorted(image) == list(range(size))
        assert [pseudonyms.permute(v, size, KEY, "t", inverse=True) for v in image] == list(range(size))


def test_pseudonyms_keep_formats_and_links(documents):
    # All personal data here is made up for the test.
    texts = [
        "Pay 4111 1111 1111 1111 or 4111-1111-1111-1111, call +1 (017) 555-7713.",
        "card 4111111111111111; not a card 4111111111111112; born 2020-02-29, not 2021-02-29",
        "joe.7@mail.example.com at 10.0.0.1, not 300.1.1.1, ssn 123-45-6789",
        None,
        "",
        "no data " * 30_000 + "10.0.0.1",
    ]
    rows = pseudonyms.pseudonymize(documents(texts), KEY).orderBy("doc_id").collect()
    out = [r.text for r in rows]
    cards = re.findall(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}", out[0])
    assert cards == [" ", "-"]
    digits = [re.sub(r"\D", "", m[0]) for m in re.finditer(r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}", out[0] + out[1])]
    assert digits[0] == digits[1] == digits[2] != "4111111111111111" and digits[3] == "4111111111111112"
    assert pseudonyms._check_digit(digits[0][:-1]) == int(digits[0][-1])
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.", out[0]) and "555-7713" not in out[0]
    assert "2020-02-29" not in out[1] and "not 2021-02-29" in out[1]
    assert re.fullmatch(r"[a-z]{3}\.\d@mail\.example\.com at [\d.]+, not 300\.1\.1\.1, ssn \d{3}-\d\d-\d{4}", out[2])
    assert "joe" not in out[2] and "10.0.0.1" not in out[2] and "123-45-6789" not in out[2]
    assert out[3] == out[4] == ""
    assert out[5].startswith("no data no") and out[5].split()[-1] == out[2].split()[2][:-1]
    assert [[x.kind for x in r.replaced] for r in rows] == [["card", "card", "phone"], ["card", "date"], ["email", "address", "social"], [], [], ["address"]]


def test_cards_are_found_beside_other_numbers():
    # All card numbers, codes and addresses here are made up for the test.
    alone = {c: pseudonyms.pseudonymize_text(c, KEY)[0] for c in ("4111 1111 1111 1111", "4111111111111111", "3782 822463 10005")}
    for card, new in alone.items():
        assert new != card
        for before, after in [("", " 12/26"), ("", " 123"), ("", " 12/26 123"), ("", "/123"), ("12 ", ""), ("123 ", " 1234"), ("", " 12 26")]:
            text, found = pseudonyms.pseudonymize_text(before + card + after, KEY)
            assert text == before + new + after and [f["kind"] for f in found] == ["card"]
        text, found = pseudonyms.pseudonymize_text(f"{card} 10.0.0.1", KEY)
        assert text.startswith(new + " ") and "10.0.0.1" not in text and [f["kind"] for f in found] == ["card", "address"]
    assert pseudonyms.pseudonymize_text("41111111 11111111 123", KEY)[0].endswith(" 123")


def test_dates_phones_and_accounts_of_several_countries():
    # All personal data here is made up for the test.
    values = {
        "date": ["31.12.1999", "12/31/1999", "31/12/1999", "03/04/2001", "5.12.1980", "1.2.1980", "7-10-2010"],
        "phone": ["+33 1 23 45 67 89", "+49 30 12345678", "+49 (0)30 12345678", "+34 912 345 678", "+33123456789", "0049 30 12345678", "+1 017 5557713"],
        "iban": ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"],
    }
    for kind, texts in values.items():
        for value in texts:
            new = pseudonyms.pseudonymize_text(value, KEY)[0]
            assert new != value and re.sub(r"\d", "0", re.sub("[A-Z]", "A", new)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", value))
            assert pseudonyms.pseudonymize_text(new, KEY)[1] == [{"kind": kind, "start": 0, "length": len(value)}]
            for before, after in [("(", ")."), ("x: ", " BIC"), ("", ", 12/26")]:
                assert pseudonyms.pseudonymize_text(before + value + after, KEY)[0] == before + new + after
    text, found = pseudonyms.pseudonymize_text("+49 30 12345678 31.12.1999", KEY)
    assert [f["kind"] for f in found] == ["phone", "date"]
    assert pseudonyms.pseudonymize_text("+33 1 23 45 67 89 12", KEY)[0].endswith(" 12")
    for other in ("31.13.1999", "30.02.2000", "DE88 3704 0044 0532 0130 00"[:12], "1.2.1999.4.5", "+33 1 23", "version 10.12.3"):
        assert pseudonyms.pseudonymize_text(other, KEY) == (other, [])


def test_short_dates_can_be_undone():
    for style in ("{d:02}.{m:02}.{y}", "{d}/{m}/{y}", "{m:02}/{d:02}/{y}"):
        dates = {style.format(d=d, m=m, y=2001) for d in range(1, 29) for m in range(1, 13)}
        new = {d: pseudonyms.pseudonymize_text(d, KEY)[0] for d in dates}
        back = lambda value, size: pseudonyms.permute(value, size, KEY, "date", inverse=True)
        assert all(pseudonyms._short_date(n, back) == d for d, n in new.items())


def test_encoding_matches_the_tokenizer_on_whole_texts(sample, documents):
    definition = jobs.tokenizer()
    whole = Tokenizer.from_str(definition)
    rng = random.Random(5)
    odd = ["", None, " \t\n", "a\x1cb\x85c　d", "ΑΣ ΟΔΟΣ İstanbul ﬁ été", "<|endoftext|>x<|startoftext|> <|endof", "'s DON'T we'll 12³½", "́ combining", "语言模型😀😀", "x" * 3000, "é" * 500]
    odd += ["".join(f"a{chr(c)}b {chr(c)} " for c in range(0x320))]
    odd += ["".join(rng.choice("abé ñ'’.,\n\tß0٣字̈🙂<|>") for _ in range(300)) for _ in range(40)]
    tables = [*sample.values(), documents(odd), documents(odd[:3], [7, 7, 7]), documents([])]
    for docs in tables:
        texts = sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
        coded = bpe.decode(bpe.encode(docs, definition), definition).collect()
        want = [(i, whole.encode(t, add_special_tokens=False).ids) for i, t in texts]
        assert sorted((r.doc_id, r.ids) for r in coded) == sorted(want)
        assert all(r.decoded == whole.decode(r.ids, skip_special_tokens=False) for r in coded)


def _without_repeats(texts, size):
    """Count every window by its words."""
    words = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    windows = [[tuple(w[i : i + size]) for i in range(len(w) - size + 1)] for w in words]
    n = Counter(x for ws in windows for x in ws)
    covered = [{j for i, x in enumerate(ws) if n[x] > 1 for j in range(i, i + size)} for ws in windows]
    return [" ".join(x for j, x in enumerate(w) if j not in c) for w, c in zip(words, covered)]


@pytest.mark.parametrize("size", [2, 5, 6])
def test_repeats_match_counting_every_window(documents, size):
    rng = random.Random(size)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [None, "", " \n", "a " * 50, "a b " * 20, "x y z\x0bw\x1cv u t s", "q\xa0r " * 9, texts[3], texts[3]]
    got = repeats.remove_repeats(documents(texts), window=size, sketch_bits=16).orderBy("doc_id").collect()
    assert [r.text for r in got] == _without_repeats(texts, size)


def test_repeats_in_whole_documents(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").orderBy("doc_id").collect()
        want = _without_repeats([r.text for r in docs], 35)
        got = {r.doc_id: r for r in jobs.repeated_passages(spark, f"{data_root}/{folder}").collect()}
        assert [got[r.doc_id].kept_sha256 for r in docs] == [hashlib.sha256(t.encode()).hexdigest() for t in want]


def test_repeats_with_equal_ids_and_no_rows(documents):
    text = " ".join(map(str, range(40)))
    got = repeats.remove_repeats(documents([text, text + " x", "alone " * 3, text], [1, 1, 1, None]), window=35, sketch_bits=16).collect()
    assert sorted(r.text for r in got) == ["", "", "alone alone alone", "x"]
    assert repeats.remove_repeats(documents([]), sketch_bits=16).collect() == []
