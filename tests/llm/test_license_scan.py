"""License names by plain search, and notices with words changed. All texts are made up for the tests."""

import random
import re

import pytest

from kpi_ledger.llm import license_scan
from kpi_ledger.llm.license_scan import NAMES, NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = str.maketrans(license_scan.UPPER, license_scan.LOWER)
MIT = next(text for label, text in NOTICES if label == "mit")


def words_of(text):
    return WORD.findall((text or "").translate(TO_LOWER))


def names_in(text):
    words = words_of(text)
    return sorted((at, at + len(name.split()), label) for label, name in NAMES
                  for at in range(len(words)) if words[at:at + len(name.split())] == name.split())


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(1)
    parts = ["mit", "license", "gnu", "general", "public", "apache", "cc", "by", "éa", "of", "MIT License", "CC-BY", "x_y"]
    texts = [rng.choice(["", " ", "("]) + rng.choice([" ", "\n", ". "]).join(rng.choices(parts, k=rng.randint(1, 60)))
             for _ in range(60)]
    texts += [None, "", " . ", "İ K MİT LICENSE MIT LICENSE", "mit license " * 3000, "mit", texts[0]]
    frame = spark.createDataFrame([(i % 50, t, "clash", "clash") for i, t in enumerate(texts)],
                                  "doc_id long, text string, id string, words string")
    return texts, license_scan.scan(frame, ["doc_id", "text", "id"]).collect()


def test_names_as_by_plain_search(scanned):
    texts, found = scanned
    assert len(found) == len(texts)
    assert sorted(r.row.text or "" for r in found) == sorted(t or "" for t in texts)
    for r in found:
        assert r.n_words == len(words_of(r.row.text))
        names = sorted((p.start, p.end, p.label) for p in r.places if p.template < len(NAMES))
        assert names == names_in(r.row.text)


def labels(spark, text):
    frame = spark.createDataFrame([(text,)], "text string")
    return [(p.label, p.start) for p in license_scan.scan(frame, []).first().places]


def test_notices_with_changed_words(spark):
    words = MIT.split()
    assert labels(spark, "So: " + MIT) == [("mit", 1)]
    dropped, added = words[:9] + words[10:], words[:12] + ["hereby"] + words[12:]
    assert labels(spark, " ".join(dropped)) == [("mit", 0)]
    assert labels(spark, " ".join(added)) == [("mit", 0)]
    assert labels(spark, " ".join(words[:12])) == []                    # under half of it
    assert labels(spark, " ".join(reversed(words))) == []
    assert labels(spark, " ".join(w + " so" for w in words)) == []


def test_empty_table(spark):
    assert license_scan.scan(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
