"""Corpus operators against plain versions of what they promise, on small rows with odd ones among them."""

import hashlib
import html
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kpi_ledger.llm import (
    components,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_rules,
    repeated_text,
    sharding,
    source_mix,
    token_counts,
    tokenizer,
    vector_search,
)

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, row string"
WORD = re.compile("[^\x20\x09-\x0D]+")


def texts():
    """Made-up texts: copies, near copies, a shared passage, long and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéüñ") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(30)]
    near = prose[0].split(" ")
    near[5] = "changed"
    shared = " ".join(rng.choices(vocabulary, k=90))
    return [*prose, prose[0], prose[1], " ".join(near), "x " + shared + " y z", "q\n" + shared, None, "", " \t\n", "one two",
            "One TWO", "a" * 3000, "same line\n" * 300, "Mail a.b@c.de or +1 (988) 555-2485, card 4041894974608795, ip 1.2.3.4 it's",
            "été 日本語 ½ <|endoftext|> 'll " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "b", None][i % 3], None, "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_quality_measures(docs, nothing):
    def plain(text):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice)

    judged = quality_rules.judge(docs, docs.columns)
    got = by_id(judged, "row.doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert got == {i: plain(t) for i, t in enumerate(texts())}
    assert judged.select("row.*").columns == docs.columns
    assert judged.filter("kept AND base_failed").isEmpty()
    assert quality_rules.judge(nothing, ["doc_id"]).count() == 0


def test_a_bad_host_loses_its_documents(spark):
    rows = [("bad", i < 95) for i in range(100)] + [("good", i < 5) for i in range(100)] + [("small", True)] * 2
    hosts = quality_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"))
    assert {r.host: r.host_rejected for r in hosts.collect()} == {"bad": True, "good": False, "small": False}


def test_personal_data(spark, docs):
    found = personal_data.find(docs)
    spans = by_id(found, "doc_id", personal_data.as_text(F.col("findings")))
    text = texts()[-2]
    kinds = {"email": "a.b@c.de", "phone": "+1 (988) 555-2485", "card": "4041894974608795", "ip": "1.2.3.4"}
    assert spans[len(texts()) - 2][0] == ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in kinds.items())
    hidden = by_id(found, "doc_id", personal_data.redact(F.col("text"), F.col("findings")))[len(texts()) - 2][0]
    assert hidden == "Mail <email> or <phone>, card <card>, ip <ip> it's"
    # Made-up account numbers: the first has valid check digits.
    more = spark.createDataFrame([(1, "iban GB82 WEST 1234 5698 7654 32"), (2, "iban GB83 WEST 1234 5698 7654 32"),
                                  (3, "999.1.1.1 a@b a@b.c@d.e " + "1" * 500)], "doc_id long, text string")
    got = by_id(personal_data.find(more), "doc_id", personal_data.as_text(F.col("findings")))
    assert got[1][0] == "iban:5:32" and got[2][0] == "" and got[3][0] == "email:14:19"


def found_spans(spark, texts):
    """The found strings of each text."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.findings] for r in personal_data.find(rows).collect()}
    return [found[i] for i in range(len(texts))]


def test_account_numbers_end_where_their_country_says(spark):
    # Account numbers from public format examples, in made-up sentences.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    assert found_spans(spark, [f"{british} Please pay", f"{german} BIC COBADEFFXXX", f"to {british} {german} 17 A", f"{british}X"]) == [
        [british], [german], [british, german], []]


def test_context_counts_on_both_sides_and_for_whole_lists(spark):
    # Made-up numbers.
    one, two, three = "212-555-0100", "212-555-0199", "212-555-0142"
    far = " and so on" * 9
    assert found_spans(spark, [f"Call {one} or {two}", f"{one} (phone)", f"{one}, {two}, {three} (fax)", f"{one}, {two}",
                               f"{one}{far} call {two}{far} {three}", "ssn 123-45-6789, 123-45-6780"]) == [
        [one, two], [one], [one, two, three], [], [two], ["123-45-6789", "123-45-6780"]]


def test_mix_reaches_its_targets(docs, nothing):
    mixed = source_mix.mix(docs, ["doc_id"])
    rows = mixed.collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own) / 2
        assert own[0].target <= 2 * own[0].source_size + 1e-6
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert by_id(source_mix.mix(docs, ["doc_id"]), "row.doc_id", "copies") == by_id(mixed, "row.doc_id", "copies")
    assert source_mix.mix(nothing, ["doc_id"]).count() == 0


def test_shards_fit_and_split_only_when_too_large(docs, nothing):
    limit = 4000
    rows = sharding.shard(docs.unionByName(docs.filter("doc_id = 0")), ["doc_id"], limit).collect()
    assert len(rows) == len(texts()) + 1
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(s) <= limit or len(s) == 1 for s in sizes.values())
    for name in sizes:
        parent = name[:-1]
        assert not name or sum(sum(s) for k, s in sizes.items() if k.startswith(parent)) > limit
        assert not any(k != name and k.startswith(name) for k in sizes)
    assert sharding.shard(nothing, ["doc_id"], limit).count() == 0


def test_tokens_of_every_character():
    """All code points but the inside of the large uniform blocks and the private and unused planes."""
    blocks = [range(0x4E10, 0x9FE0), range(0xAC10, 0xD790), range(0xD800, 0xF900), range(0x20010, 0x2A000),
              range(0x33500, 0x3CFF0), range(0x3FD00, 0xE0000), range(0xE0200, 0x110000)]
    characters = [chr(c) for c in range(0x110000) if not any(c in block for block in blocks)]
    tokens = tokenizer.load(FILE)
    texts = [f"a{c}b 1{c} {c}{c}!{c}" for c in characters]
    expected = [np.array(e.ids, "<u4").tobytes() for e in tokens.library.encode_batch(texts, add_special_tokens=False)]
    assert [c for c, own, right in zip(characters, tokens.encode(texts), expected) if own != right] == []
    assert [c for c, text, right in zip(characters, texts, expected) if 4 * token_counts.count(text, tokens) != len(right)] == []


def test_tokens_are_those_of_the_library(docs, nothing):
    library = Tokenizer.from_file(FILE)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts()]
    got = by_id(token_counts.count_tokens(docs, FILE, 100), "doc_id", "n_bytes", "n_tokens")
    assert got == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(texts(), ids))}
    tokens = tokenizer.load(FILE)
    for text, expected in zip(texts(), ids):
        if "<|" not in (text or ""):
            assert token_counts.count(text or "", tokens, chunk=7) == len(expected)
    pieces = packing.pack(docs, FILE).collect()
    for p in pieces:
        whole = [*ids[p.doc_id], 1]
        part = np.array(whole[p.start:p.start + p.length], "<u4")
        assert (p.doc_tokens, p.ids_crc32) == (len(whole), zlib.crc32(part.tobytes()))
    assert sum(p.length for p in pieces) == sum(len(i) + 1 for i in ids)
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in own:
            assert p.offset == end
            end += p.length
        assert end <= packing.LENGTH and end & (end - 1) == 0
    assert packing.pack(nothing, FILE).count() == 0


def test_near_duplicates(docs, nothing):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [plain(t) for t in texts()], list(range(len(texts())))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = by_id(near_duplicates.find(docs), "doc_id", "n_shingles", "component_id", "kept")
    assert got == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    assert near_duplicates.find(nothing).count() == 0


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (200, 200)], "a long, b long")
    assert by_id(components.components(links), "id", "component") == {
        **{i: (0,) for i in range(61)}, 100: (100,), 101: (100,)}


def test_repeated_text(docs, nothing):
    length, bodies, seen = 400, [(t or "").encode() for t in texts()], {}
    for b in bodies:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] = seen.get(b[i:i + length], 0) + 1
    expected = {}
    for n, b in enumerate(bodies):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        expected[n] = len(b), int(gone.sum()), hashlib.sha256(kept).hexdigest()
    assert by_id(repeated_text.cut(docs), "doc_id", "n_bytes", "n_removed", "kept_sha256") == expected
    assert repeated_text.cut(nothing).count() == 0


def test_common_text_does_not_fill_one_group(spark):
    line = b"the same made-up line\n" * 200
    rank, whole, _, _ = (np.tile(x, 50) for x in repeated_text.anchors(line))
    ranks, copies = repeated_text.gathered(rank, whole, np.arange(len(rank)))
    assert copies.sum() == len(rank) and np.count_nonzero(copies) == len(set(zip(rank, whole)))
    assert np.unique(ranks, return_counts=True)[1].max() <= len(set(whole))
    assert set(ranks[copies > 0]) == set(rank)

    # Copies in every partition and one text that occurs once; all made up.
    text, alone = line.decode(), " ".join(map(str, range(1000)))
    rows = [(i, alone if i == 30 else text) for i in range(60)]
    found = repeated_text.cut(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert by_id(found, "doc_id", "n_removed", "n_spans") == {i: (0, 0) if t == alone else (len(t), 1) for i, t in rows}


def test_neighbours(spark):
    random_numbers = np.random.default_rng(1)
    points = random_numbers.standard_normal((600, 16))
    points[300:400] = points[300]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16),
                                                              (903, [None] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.neighbours(table, F.col("vec_id") % 50 == 0).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        best = [i for i in np.lexsort((np.arange(600), -(unit @ unit[q]).round(12))) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * 12
    # Vectors of another length are searched among themselves.
    few = table.unionByName(spark.createDataFrame([(950, [1.0, 2.0]), (951, [2.0, 1.0]), (952, [-1.0, 0.5])], table.schema))
    few = [(r.vec_id, round(r.score, 9)) for r in vector_search.neighbours(few, F.col("vec_id") == 950).collect()]
    assert few == [(951, 0.8), (952, 0.0)]
    assert vector_search.neighbours(table.limit(0), F.lit(True)).count() == 0


def test_page_texts(spark):
    # Made-up pages of one template.
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href=/>Home</a></nav>{}"
            "<footer>&copy; us</footer></body></html>")
    articles = ["<article><h1>A &amp; B</h1><p>one\n  <b>two</b><p>three<br>four<div class='comments'>me</div></article>",
                "<article><p>x</p><form>Sign up</form></article>", ""]
    rows = [(i, f"https://h.example/{i}", page.format(a)) for i, a in enumerate(articles)]
    rows += [(3, None, None), (4, "odd", ""), (5, "https://i.example", f"<div class=links><a>q</a><a>r</a></div><p>{html.escape('a<b')}")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {k: v[0] for k, v in by_id(page_text.extract(table), "page_id", "text").items()}
    assert got == {0: "A & B\none two\nthree\nfour", 1: "x", 2: "", 3: "", 4: "", 5: "a<b"}
    assert page_text.extract(table.limit(0)).count() == 0


def page_texts(spark, *pages):
    """Texts of pages of one host."""
    rows = [(i, f"https://h.example/{i}", p) for i, p in enumerate(pages)]
    found = by_id(page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "text")
    return [found[i][0] for i in range(len(pages))]


def test_articles_stay_whole_whatever_their_containers_are_called(spark):
    # Made-up pages.
    article = ("<article><h1>T</h1><p>one</p><section id='related-work'><h2 id='search'>S</h2><p>two</p></section>"
               "<div class='comments'><p>me</p></div></article>")
    teaser = "<div class='sidebar'><article><h2>Teaser</h2><p>t</p></article></div>"
    assert page_texts(spark, f"<body><div class='layout has-sidebar'>{article}{teaser}</div></body>",
                      f"<body><form>{article}</form></body>", f"<body>{article}{teaser}</body>") == ["T\none\nS\ntwo"] * 3
    assert page_texts(spark, "<div class='has-sidebar'><p>a</p><p>b</p><div class='sidebar'>s</div></div>") == ["a\nb"]


def test_plain_lists_stay_beside_lists_of_links(spark):
    # Made-up pages without an article element.
    menu = "<ul><li><a>x</a></li><li><a>y</a></li></ul><p><a>q</a></p><p><a>r</a></p>"
    links = "<div class='links'><a>q</a><a>r</a></div>"
    assert page_texts(spark, f"<ul><li>one</li><li>two</li></ul><p>three</p>{links}<footer>{menu}</footer>",
                      f"<p>four</p><footer>{menu}</footer>") == ["one\ntwo\nthree", "four"]


def test_template_text_is_left_out_of_articles(spark):
    # Made-up pages: the last paragraph and the division are the template's.
    page = "<article><h1>{0}</h1><p>one {0}</p><p>two {0}</p><div>By our <b>team</b></div><p>Read on tomorrow.</p></article>"
    assert page_texts(spark, *map(page.format, "abb"), "") == [f"{x}\none {x}\ntwo {x}" for x in "abb"] + [""]
    versions = ["<p>one</p><p>two</p><p>three</p><p>four</p>", "<p>one</p><p>two</p><p>three</p><p>five</p>"]
    assert page_texts(spark, *versions) == ["one\ntwo\nthree\nfour", "one\ntwo\nthree\nfive"]


def test_headings_that_all_articles_share_stay(spark):
    # Made-up recipes: all have the same headings and the same last line.
    page = ("<article>{2}<h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Boil for {1} minutes.</p><p>Serve.</p>"
            "<p>Season with {0} grains.</p><p>More recipes on Sunday.</p></article>")
    for top in ("", "<p>Free for all.</p>"):
        got = page_texts(spark, *[page.format(i, i + 20, top) for i in range(1, 8)])
        assert got == [f"Ingredients\n{i} eggs\nMethod\nBoil for {i + 20} minutes.\nServe.\nSeason with {i} grains."
                       for i in range(1, 8)]


def test_pipeline_keeps_one_copy_whatever_the_ids(spark):
    one, two, three = texts()[:3]
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (7, two), (7, three), (8, three), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, table, "").collect()]
    assert sorted(left, key=str) == sorted([one, two, three, None], key=str)


def test_pipeline_keeps_columns_and_works_stage_by_stage(spark, docs):
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = spark.createDataFrame(stage(spark, rows, "").collect(), rows.schema)
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars"] and rows.count() > 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() > 0


def test_near_duplicates_hold_few_texts_at_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": ["one two three four five six"] * 999 + [None]})
    parts = list(near_duplicates._signatures(iter([batch])))
    assert sum(p.num_rows for p in parts) == 1000
    assert max(p.num_rows for p in parts) <= near_duplicates.SLICE
