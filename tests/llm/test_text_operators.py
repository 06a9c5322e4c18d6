"""Text operators against plain Python, on small tables with odd rows.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import weakref
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import byte_pair, host_quality, leaks, near_copies, personal_data, section_tokens, token_blocks, toxicity, url_rules, web_archive, words

WORDS = "the river runs past an old mill where grain was ground for bread until the wheel broke and nobody came to mend it".split()
LONG = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] + str(i % 13) for i in range(400))
TEXTS = [
    LONG, LONG, LONG.upper(), LONG + " and one more", LONG[:300], "", None, " \n\t ", "one two", "One  TWO", "same line\n" * 30,
    "ünïcödé \U0001f389 text, it's 12.5% of\n\nall   lines ", "x" * 3000, "a b c d e", "### $$$ " * 40,
]
SECRETS = [f"abcdefghij{i:010}" for i in range(50)]
DOCS = "doc_id long, text string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """One row for each text, an extra column with a clashing name, and a host without a name."""
    rows = [(i * 3 + 1, t, None if i % 5 == 4 else f"host{i % 2}", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).withColumn("node", F.lit("extra")).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def by_id(frame):
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def test_byte_pairs_equal_tiktoken(docs, empty, ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_pair.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pair.encode_text(docs, ranks)
    for row in byte_pair.decode_ids(encoded, ranks, output="back").collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "") and bytes(row.back) == (row.text or "").encode()
    assert byte_pair.encode_text(empty, ranks).count() == 0


def test_byte_pairs_equal_tiktoken_around_wide_spaces(ranks):
    plain = tiktoken.Encoding("plain", pat_str=byte_pair.PATTERN, mergeable_ranks=ranks, special_tokens={})
    signs = "\x1c\x1f\x85\xa0\u1680\u180e\u2000\u2005\u200a\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
    texts = [t for c in signs for t in (f"x {c} {c} y", f"x{c} y", f"{c} ", f"{c}", f"x {c}\n{c}{c}  \n", f"é{c}\ty")]
    found = [ids[a:b].tolist() for _, bounds, ids in byte_pair.BytePairs(ranks).encode(pa.array(texts)) for a, b in zip(bounds, bounds[1:])]
    assert found == [plain.encode_ordinary(t) for t in texts]


def test_token_blocks_round_trip(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokens = token_blocks.tokenize(docs, file.read(), end_id=2)
    table = token_blocks.Frequencies.of(token_blocks.count_ids(tokens))
    folder = f"file://{tmp_path}/blocks"
    os.makedirs(f"{tmp_path}/blocks")
    found = by_id(token_blocks.read_blocks(token_blocks.write_blocks(tokens, table, folder), table, folder))
    plain, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i * 3 + 1] == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_block_checkpoints_and_checksums():
    ids = np.random.default_rng(5).integers(0, 300, 200_000) ** 2 // 300
    table = token_blocks.Frequencies.of(np.bincount(ids))
    block = token_blocks.pack_block(np.array([4, 9]), np.array([150_000, 50_000]), ids, table)
    doc_ids, counts, found = token_blocks.unpack_block(block, table, table.symbols())
    assert (found == ids).all() and doc_ids.tolist() == [4, 9] and counts.tolist() == [150_000, 50_000]
    step = 2048 * token_blocks.CHECKPOINT
    small = token_blocks.pack_block(np.array([1]), np.array([640 * 300]), np.resize(ids, 640 * 300), table)
    assert (token_blocks.unpack_block(small, table, table.symbols(), 0, 1)[2] == np.resize(ids, 640 * 300)[:step]).all()
    with pytest.raises(ValueError):
        token_blocks.unpack_block(block[:-4000] + b"\x01" * 4000, table, table.symbols())


def plain_components(texts):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_equal_brute_force(spark, docs, empty):
    assert by_id(near_copies.near_copies(docs)) == plain_components({i * 3 + 1: t for i, t in enumerate(TEXTS)})
    assert near_copies.near_copies(empty).count() == 0
    # A family whose members resemble the original more than each other, and a chain.
    words = LONG.split()
    family = {i: " ".join(w if (k * 7 + i * 31) % 97 > i % 4 else f"new{i}" for k, w in enumerate(words)) for i in range(60)}
    family |= {100 + i: " ".join(words[i * 15 : i * 15 + 200]) for i in range(8)}
    assert by_id(near_copies.near_copies(spark.createDataFrame(list(family.items()), "doc_id long, text string"))) == plain_components(family)


def test_every_short_text_has_its_shingles():
    groups = list(words.shingle_sets(pa.array([f"a short text {i}" for i in range(5000)])))
    assert np.concatenate([np.diff(bounds) for _, bounds, _ in groups]).tolist() == [1] * 5000
    assert len(np.unique(np.concatenate([found for _, _, found in groups]))) == 5000


def test_quality_counts_equal_plain_python(docs, empty):
    for row in host_quality.judge(docs).collect():
        text, m = row.text or "", row.measures
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)
        assert tuple(m) == want
        assert not row.kept or len(words) >= 20
        assert row.kept or text != LONG
    assert host_quality.judge(empty).count() == 0


def test_bad_hosts_are_held_to_the_stricter_limit(spark):
    mild = LONG + " #" * 60  # breaks one rule
    rows = [(i, mild if i % 10 else LONG, "bad", 0) for i in range(60)] + [(100 + i, LONG if i else mild, "good", 0) for i in range(60)]
    kept = {r.doc_id for r in host_quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == {i for i in range(0, 60, 10)} | {100 + i for i in range(60)}


def test_personal_data_spans_and_masking(spark, empty):
    cases = {
        "a@b.c_d@e.f.g x@y \U0001f389 q@r.s": ("email:0:5,email:5:13,email:20:25", "[EMAIL][EMAIL] x@y \U0001f389 [EMAIL]"),
        "256.1.1.1 at 10.2.3.255": ("ip:13:23", "256.1.1.1 at [IP]"),
        "4111 1111 1111 1111, 4111-1111-1111-1112": ("card:0:19", "[CARD], 4111-1111-1111-1112"),
        "call +1 (555) 123-4567 now": ("phone:5:22", "call [PHONE] now"),
        "DE89 3704 0044 0532 0130 00": ("iban:0:27", "[IBAN]"),
        "DE88 3704 0044 0532 0130 00": ("", "DE88 3704 0044 0532 0130 00"),
        "token: abcdefghij0123456789": ("secret:7:27", "token: [SECRET]"),
        "build abcdefghij0123456789": ("", "build abcdefghij0123456789"),
        "SSN: 123-45-6789, 987-65-4321": ("ssn:5:16,ssn:18:29", "SSN: [SSN], [SSN]"),
        "123-45-6789 is my SSN": ("ssn:0:11", "[SSN] is my SSN"),
        "SSN of the person who lives in the house by the river: 123-45-6789": ("", "SSN of the person who lives in the house by the river: 123-45-6789"),
        "keys: " + ", ".join(SECRETS): (",".join(f"secret:{6 + 22 * i}:{26 + 22 * i}" for i in range(50)), "keys: " + ", ".join(["[SECRET]"] * 50)),
        "\n".join(SECRETS) + " are keys": (",".join(f"secret:{21 * i}:{21 * i + 20}" for i in range(50)), "\n".join(["[SECRET]"] * 50) + " are keys"),
        "1" * 50_000: ("", "1" * 50_000), "": ("", ""), None: ("", None),
    }
    df = spark.createDataFrame([(t, "clash") for t in cases], "text string, found string")
    spans = F.concat(*(F.col("found")[k.name] for k in personal_data.BASE_KINDS + personal_data.ADDED_KINDS))
    assert {r.text: r.s for r in personal_data.find_spans(df).select("text", personal_data.listed(spans).alias("s")).collect()} == {t: s for t, (s, _) in cases.items()}
    masked = personal_data.mask(df)
    assert masked.columns == df.columns and Counter(r.text for r in masked.collect()) == Counter(m for _, m in cases.values())
    assert personal_data.mask(empty).count() == 0


def test_personal_data_in_long_lists(spark):
    """Addresses made up for the test; a megabyte of them is found and masked within seconds."""
    n = 40_000
    text = "".join(f"user{i:06} <u{i:06}@mail.example>\n" for i in range(n))
    df = spark.createDataFrame([(text,)], "text string")
    began = time.monotonic()
    spans = personal_data.find_spans(df).select(F.col("found.email").alias("e")).first().e
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"[a-z0-9]+@mail\.example", text)]
    assert personal_data.mask(df).first().text == "".join(f"user{i:06} <[EMAIL]>\n" for i in range(n))
    assert time.monotonic() - began < 60


def test_lines_of_long_texts(spark):
    texts = ["ü\n" * 300_000, "\n\na\n", "one", "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").select("doc_id", section_tokens.paragraphs("text").alias("s"))
    began = time.monotonic()
    found = {r.doc_id: r.s and [tuple(s) for s in r.s] for r in found.collect()}
    assert time.monotonic() - began < 60
    assert found == {0: [(2 * i, 2 * i + 2) for i in range(300_000)], 1: [(0, 1), (1, 2), (2, 4)], 2: [(0, 3)], 3: [], 4: None}


def test_clashing_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "write to a@b.c", "x", "mine", "own")], "doc_id int, text string, source string, host string, found string")
    assert tuple(personal_data.mask(docs).first()) == (1, "write to [EMAIL]", "x", "mine", "own")
    assert host_quality.judge(docs).select("host", "found", "kept").first() == ("mine", "own", False)


def test_leaks_are_found_and_clean_text_is_not(spark, docs, empty):
    items = [(1, "Which bird sings before the first light of day? The small brown wren does so."), (2, None), (3, ""), (4, "Iron rusts when water and air reach it.")]
    items = spark.createDataFrame(items, "item_id long, text string")
    leaky = [(900, LONG + "\n" + "which bird sings before the first light of day?\nThe small brown wren does so. " + LONG, "h", 1), (901, "Iron rusts when water and air reach it.", "h", 1), (902, "Iron and water and air", "h", 1)]
    every = docs.select(empty.columns).union(spark.createDataFrame(leaky, DOCS))
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(every, items).collect()} == {(900, 1), (901, 4)}
    assert leaks.find_leaks(every, items.where("false")).count() == 0 and leaks.find_leaks(empty, items).count() == 0


def test_leaks_are_found_in_capitals_and_with_other_punctuation(spark):
    items = {1: "Où dort l'été, près de la forêt gelée? Sous la pierre, là-bas.", 2: "Где зимует старый ёж, когда падает снег? Под корнями дуба.", 3: "Die Straße führt an großen Flüssen vorbei.", 4: "?!"}
    texts = {i: " ".join(w + "!!" for w in t.upper().split()) for i, t in items.items()} | {5: items[1].replace(" ", "\u00a0"), 6: "...", 7: None}
    found = leaks.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3), (5, 1)}
    signs = spark.createDataFrame([(4, "?!")], "item_id long, text string")
    assert leaks.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), signs).count() == 0


def test_leaks_of_many_items_in_few_passes(spark, monkeypatch):
    items = {i: " ".join(f"{w}{i}" for w in WORDS[:12]) + "." for i in range(1300)}
    texts = {i: LONG + " " + items[i] if i % 100 == 0 else LONG for i in range(1300)}
    tables = [spark.createDataFrame(list(x.items()), s) for x, s in ((texts, "doc_id long, text string"), (items, "item_id long, text string"))]
    assert [len(x) for x in leaks._indexes(tables[1], "item_id", "text")] == [3]
    want = [(i, i) for i in range(0, 1300, 100)]
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(*tables).collect()) == want
    monkeypatch.setattr(leaks, "PASS_BYTES", 50_000)
    assert len(list(leaks._indexes(tables[1], "item_id", "text"))) > 1
    assert sorted((r.doc_id, r.item_id) for r in leaks.find_leaks(*tables).collect()) == want


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "words " * 40
    rows = [(5, "http://a/ b", page), (3, None, page), (9, "http://c", page), (4, "http://d", None), (6, "http://e", "short"), (7, "http://e", "short"), (8, "http://é", "é" * 60)]
    os.makedirs(f"{tmp_path}/warc")
    folder = f"file://{tmp_path}/warc"
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in web_archive.read_archives(index, folder).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {3: None, 4: None, 5: 3, 6: None, 7: None, 8: None, 9: 3}
    for i, _, html in rows:
        content = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        assert bytes(found[i].content) == (b"" if found[i].refers_to else content)
    import pyarrow.fs

    for name in {r.file for r in index.collect()}:
        with pyarrow.fs.LocalFileSystem().open_input_file(f"{tmp_path}/warc/{name}") as source:
            assert len(web_archive.read_seek_table(source)) == index.where(F.col("file") == name).select("frame").distinct().count()


@pytest.mark.parametrize("rule", section_tokens.RULES)
def test_sections_share_out_all_tokens(docs, ranks, rule):
    plain = tiktoken.Encoding("plain", pat_str=byte_pair.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = section_tokens.section_tokens(docs.withColumn("sections", section_tokens.paragraphs("text")), ranks, rule)
    totals = {r.doc_id: r.n for r in found.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert totals == {i * 3 + 1: len(plain.encode_ordinary(t)) for i, t in enumerate(TEXTS) if t}


def test_tokens_across_a_boundary():
    spans = np.array([0, 3, 7]), np.array([3, 7, 9])
    sections = np.array([0, 4]), np.array([4, 9])
    assert section_tokens.attribute(*spans, *sections, "first").tolist() == [0, 0, 1]
    assert section_tokens.attribute(*spans, *sections, "most").tolist() == [0, 1, 1]


def test_address_rules(spark):
    bad = [(i, f"http://www.pills{i % 3}.example.com/en/{i}?buy=1", True) for i in range(60)]
    good = [(100 + i, f"http://www.news{i % 9}.example.com/en/{i}", False) for i in range(90)]
    labelled = spark.createDataFrame(bad + good, "id long, url string, bad boolean")
    urls = {1: "https://X.Example.NET/en/1", 2: "http://example.net/de/1?x", 3: "http://notnet/", 4: None, 5: "no scheme", 6: "http://a.org/fr/", 7: "http://b.com/en/9?buy=2", 8: "http://b.com/en/9"}
    found = url_rules.judge_addresses(spark.createDataFrame(list(urls.items()), "id long, url string"), labelled, url_rules.CURATED)
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == {
        1: ("x.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de/1", "net/", "block"), 3: ("notnet", "/", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("a.org", "/fr/", "org/fr/", "allow"), 7: ("b.com", "/en/9", None, "block"), 8: ("b.com", "/en/9", None, "allow"),
    }


def test_address_rules_use_every_part(spark):
    """Bad addresses share a second folder, a later query key or a value, and a long beginning that good ones have too."""
    start = "http://" + ".".join(f"part{i}" for i in range(15)) + ".com/" + "".join(f"f{i}/" for i in range(15))
    bad = [f"{start}en/pills/{i}" for i in range(50)] + [f"{start}en/{i}?page={i}&buy={i}" for i in range(50)] + [f"{start}{i}?kind=win" for i in range(50)]
    good = [f"{start}en/news/{i}?page={i}&kind=talk" for i in range(300)]
    labelled = spark.createDataFrame([(u, True) for u in bad] + [(u, False) for u in good], "url string, bad boolean")
    urls = ["http://new.com/en/pills/77", "http://new.com/?x=1&buy=2", "http://new.com/a?kind=win#top", "http://new.com/en/news/1?page=2&kind=talk", None]
    # Ids that repeat or are null, and a repeated row.
    pages = spark.createDataFrame([(7, urls[0]), (7, urls[3]), (None, urls[1]), (None, urls[3]), (1, urls[2]), (1, urls[2]), (2, None)], "id long, url string")
    found = url_rules.judge_addresses(pages, labelled, url_rules.CURATED).collect()
    assert Counter((r.id, r.verdict) for r in found) == {(7, "block"): 1, (7, "allow"): 1, (None, "block"): 1, (None, "allow"): 1, (1, "block"): 2, (2, "allow"): 1}
    assert url_rules.judge_addresses(pages.where("false"), labelled, url_rules.CURATED).count() == 0
    assert {r.verdict for r in url_rules.judge_addresses(pages, labelled.where("false"), url_rules.CURATED).collect()} == {"allow"}


def test_toxicity_on_held_out_texts(spark):
    pick = lambda i, k: WORDS[zlib.crc32(f"{i} {k}".encode()) % len(WORDS)]
    text = lambda i: " ".join(("horrible scoundrel" if i % 2 and k % 20 == 9 else pick(i, k)) for k in range(60))
    rows = spark.createDataFrame([(i, text(i), i % 2) for i in range(600)], "doc_id long, text string, toxic int")
    docs = rows.select("doc_id", "text").union(spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, rows.where("doc_id < 400")).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == i % 2 for i in range(400, 600)]) > 0.95
    assert {r.score for r in toxicity.score_toxicity(docs, rows.where("toxic = 0")).collect()} == {0.0}


def test_toxicity_ignores_case_in_every_alphabet(spark):
    dictionaries = toxicity.Dictionaries(" негодяй мерзавец scélérat и в на ".encode(), " и в на ".encode())
    text = "какой негодяй и мерзавец в городе scélérat"
    found = by_id(toxicity.window_features(spark.createDataFrame([(1, text), (2, text.upper())], "doc_id long, text string"), dictionaries))
    assert found[1] == found[2] and found[1][0][0] > 0


def test_pipeline_counts_rows_without_or_with_repeated_ids(spark, tmp_path):
    item = "Iron rusts when water and air reach it, and paint keeps both away."
    other, third = LONG[::-1], " ".join(sorted(LONG.split()))
    rows = [(7, LONG), (7, LONG), (None, LONG), (None, other), (None, other), (8, third), (8, item + " " + " ".join(WORDS)), (None, item + " " + " ".join(WORDS[::-1]))]
    spark.createDataFrame([(i, t, "h", len(t)) for i, t in rows], DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(7, LONG), (None, other), *rows[5:]])
    clean = corpus_pipeline.drop_leaked_tests(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter(rows[:6])


def test_pipeline_keeps_columns_and_takes_effect(spark, tmp_path):
    texts = {1: LONG, 2: LONG + " end", 3: "too short", 4: LONG[::-1] + " mail me@example.com", 5: "Iron rusts when water and air reach it, and paint keeps both away. " + " ".join(WORDS)}
    spark.createDataFrame([(i, t, "h", len(t)) for i, t in texts.items()], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "Iron rusts when water and air reach it, and paint keeps both away.")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*DOCS.replace(" long", "").replace(" string", "").split(", "), "token_ids"]
    assert {r.doc_id: r.text.endswith("[EMAIL]") for r in found.collect()} == {1: False, 4: True}


def test_an_idle_encoder_is_released(monkeypatch):
    """Python workers go on to other jobs, which need the memory."""
    monkeypatch.setattr(byte_pair, "IDLE_SECONDS", 0.2)
    ranks = SimpleNamespace(value={bytes([b]): b for b in range(256)})
    with byte_pair._in_worker("one", ranks) as pairs:
        kept = weakref.ref(pairs)
    with byte_pair._in_worker("one", ranks) as pairs:
        assert pairs is kept()
    del pairs
    time.sleep(1)
    assert kept() is None
