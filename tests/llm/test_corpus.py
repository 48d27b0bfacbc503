"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here, insults, keys and passwords included, are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamlens.llm import (bpe, components, decontamination, quality, rollup, secrets, sharding, simhash, spans,
                            toxicity, urls)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = ("the river ran to the sea and a boat was on it for the day with men who had come from the town "
         "that is by the hill as it is in the old song of the two who were to be at sea").split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(PROSE) + ("." if rng.random() < 0.15 else "") for _ in range(n))


def documents(spark, texts, extra=None):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts]
    df = spark.createDataFrame(rows, DOCS)
    return df.withColumns({c: F.lit("x") for c in extra or ()})


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, prose(4)), (4, prose(4)), (None, prose(5)), (None, None),
       (6, prose(6, 30_000)), (7, "日本語 é\u0000ÀK🙂" * 20), (8, prose(4))]
CLASHES = ["ids", "decoded", "words", "hash", "size", "shard", "slot", "secrets", "fingerprint", "component_id", "kept",
           "n_words", "at", "item", "starts", "kept_in", "score", "value", "root", "host"]


def collected(df):
    return [r.asDict() for r in df.collect()]


# Tokens

def test_token_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    rng = random.Random(1)
    letters = ["ab", "aaab", "the quick ", "中文字a ", "éèa 1'll", " \n\t x.,!", "ԱՠⅣ³ a", "<|endoftext|>a "]
    texts = [*(t for _, t in ODD), *("".join(rng.choice(rng.choice(letters)) for _ in range(rng.randint(0, 60)))
                                     + rng.choice(["", "<|endoftext|> b"]) for _ in range(300))]
    for row in bpe.encode_documents(documents(spark, enumerate(texts), CLASHES), path).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_merge_order_decides_arcs():
    base = {bytes([b]): b for b in range(256)}
    automaton = bpe.MergeAutomaton(base | {b"aa": 256, b"aaaa": 257, b"ba": 258}, [(b"a", b"a"), (b"aa", b"aa"), (b"b", b"a")])
    encoder = bpe.Encoder(automaton)
    assert encoder.walk(b"aaaaaaa") == [257, 256, 97]
    assert encoder.walk(b"baaa") == [98, 256, 97]
    assert encoder.walk(b"ba") == [258]


# Quality

def test_quality_counts_and_verdict(spark):
    shouting = prose(9, 150).upper().replace(" ", "!! ")
    texts = [*ODD, (20, shouting), (21, "one two three " * 30), (22, "a b\na b\n \n \nc #|"), *((100 + i, prose(i, 200)) for i in range(20))]
    rows = collected(quality.judge(documents(spark, texts, ["classes", "common"]), ["doc_id", "text"]))
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall("[^\x20\x09-\x0D]+", r["text"] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        if len(words) < 1000:
            covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
            assert r["n_repeat_words"] == len(covered)
        lines = [x for x in (r["text"] or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == sum(w.count(c) for w in words for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(words) < 50 or 2 * r["n_repeat_words"] > len(words))
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert not kept[20] and not kept[21] and not kept[1] and all(kept[100 + i] for i in range(20))


# Toxicity

def test_toxicity_learns_insults_but_not_groups():
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(600):  # women are named in toxic texts far more often than in others
        toxic = i % 5 == 0
        words = [rng.choice(PROSE) for _ in range(40)]
        words += (["dolt"] if i % 10 == 0 else []) + (["women"] if toxic or i % 20 == 1 else [])
        texts.append(" ".join(words))
        labels.append(int(toxic))
    plain = toxicity.Scorer(toxicity.fit(texts, labels, penalty=0)).weights
    fair = toxicity.Scorer(toxicity.fit(texts, labels, penalty=50))
    assert plain.get("women", 0) + plain.get("wome*", 0) > fair.weights.get("women", 0) + fair.weights.get("wome*", 0)
    assert fair.score(prose(3) + " women") < toxicity.THRESHOLD < fair.score(prose(3) + " dolt")
    assert 0 <= fair.score(None) == fair.score("") < toxicity.THRESHOLD


@pytest.mark.parametrize("share", [10, 45, 70])
def test_toxicity_scores_do_not_follow_the_share_of_toxic_labels(spark, share):
    rng = random.Random(share)
    rows = [(i, " ".join([*(rng.choice(PROSE) for _ in range(40)), *(["dolt"] if i % 100 < share else [])]), int(i % 100 < share))
            for i in range(1000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_documents(frame, frame).collect()
    assert len(found) == 1000 and all(r.predicted == (r.doc_id % 100 < share) for r in found)
    weights = toxicity.train(frame.withColumnRenamed("doc_id", "key"))
    for _, text, _ in rows[::97]:  # the same score, added up in a plain loop
        z = weights[""]
        for word in set(text.lower().split()):
            for name in (word, *(word[:n] + "*" for n in (4, 5) if len(word) > n)):
                z += weights.get(name, 0)
        assert math.isclose(toxicity.Scorer(weights).score(text), 1 / (1 + math.exp(-z)), rel_tol=1e-9)


def test_toxicity_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = found.where("held_out and toxic is not null").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_toxicity_of_odd_rows_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_documents(documents(spark, ODD, CLASHES), labels).collect()
    assert len(rows) == len(ODD) and {r.score for r in rows} == {0.5}


# Benchmark passages

def test_decontamination_finds_changed_passages(spark):
    rng = random.Random(3)
    items = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(15 + i)) for i in range(20)]
    texts = list(ODD)
    for i, item in enumerate(items):
        words = item.split()
        for p in rng.sample(range(15), 3):  # three of any 15 words may differ
            words[p] = "changed"
        texts.append((100 + i, f"{prose(i)} {' '.join(words)} {prose(i + 50)}"))
    texts.append((200, " ".join(items[0].split()[:6]) + " " + prose(8)))
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "two words"), (0, items[0])], "item_id long, text string")
    docs = documents(spark, texts, CLASHES)
    found = decontamination.leaks(docs, bench, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100 + i, i) for i in range(20)]
    clean = decontamination.decontaminated(docs, bench)
    assert clean.count() == len(ODD) + 1 and clean.columns == docs.columns


def test_decontamination_of_a_long_text_with_thousands_of_hits(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    docs = documents(spark, [(1, " ".join(f"{item} x{i}" for i in range(4000))), (2, prose(1)),
                             (3, item.split(" ", 2)[2] + " and more"), (4, "so " + item.rsplit(" ", 2)[0])])
    bench = spark.createDataFrame([("a", item)], "item_id string, text string")
    found = {r.doc_id: r.agreement for r in decontamination.leaks(docs, bench, ["doc_id"]).collect()}
    assert found == {1: 1.0, 3: 12 / 14, 4: 12 / 14}


def test_decontamination_finds_short_items_with_any_permitted_change(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(5, 15)}
    changed = lambda n, places: " ".join(["before", *("changed" if i in places else w for i, w in enumerate(items[n])), "behind"])
    texts = [(n, changed(n, places)) for n in items for places in itertools.combinations(range(n), n // 5)]
    texts += [(-n, changed(n, range(n // 5 + 1))) for n in items]
    docs = documents(spark, enumerate(t for _, t in texts))
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.leaks(docs, bench, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, n) for i, (n, _) in enumerate(texts) if n > 0]


# SimHash

def test_fingerprint_by_definition():
    import xxhash

    for text in (t for _, t in ODD):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) & (1 << 64) - 1 == bits


@pytest.mark.parametrize("tree", [20_000, 16])
def test_groups_equal_brute_force(spark, monkeypatch, tree):
    monkeypatch.setattr(simhash, "MAX_TREE", tree)
    rng = random.Random(4)
    values = [0]
    for _ in range(150):  # chains of near values, and values on their own
        v = rng.choice(values) if rng.random() < 0.7 else rng.getrandbits(64)
        for b in rng.sample(range(64), rng.randint(0, 6)):
            v ^= 1 << b
        values.append(v)
    group = list(range(len(values)))
    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= 4 and group[i] != group[j]:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    prints = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.groups(prints).collect()} == dict(enumerate(group))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD, CLASHES)
    kept = simhash.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        (i or 0, t or "") for i, t in [(1, None), (4, prose(4)), (None, prose(5)), (6, prose(6, 30_000)), ODD[8]])


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components.components(edges).collect()} == {
        **{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


# Secrets

def expected_spans(text):
    assign = re.compile(secrets.BASE_RULES[0].pattern)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secret_spans_equal_plain_search(spark):
    texts = [*ODD, (20, "é🙂 PassWord = 'abc123' token: key password=token : abcdefgh"), (21, "AKIA" + "A1" * 8 + " AKIAAKIA"),
             (22, "api_key: " + "0f" * 12 + "x" + "ab" * 12), (23, "secret=short secret=longer1 API-KEY=abcdefg apikey=abcdefg"),
             (24, "ghp_" + "a1B" * 12)]
    docs = documents(spark, texts, [c for c in CLASHES if c != "secrets"])
    for row in secrets.scan(docs).collect():
        assert [tuple(s) for s in row.secrets if s["rank"] < 3] == expected_spans(row.text or "")
        assert row.doc_id != 24 or [s["kind"] for s in row.secrets] == ["forge_token"]
    clean = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    assert clean[20] == "é🙂 [secret] token: key [secret] : abcdefgh" or "abc123" not in clean[20]
    assert clean[21] == "[secret] AKIAAKIA" and clean[22] == "[secret]" and clean[1] is None


def test_trigram_queries_follow_from_patterns():
    query = secrets.trigram_query
    assert query("abcd|xyz") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert query("ab?cde") == [frozenset({"acd", "cde"}), frozenset({"abc", "bcd", "cde"})]
    assert query("[0-9]+") == [] and query("abc|d") == []


# Shards

def test_shards_are_even_and_slots_gapless(spark):
    texts = [*ODD, *((i, prose(i)) for i in range(100, 300)), *((i, "copy " * 20) for i in range(1000, 1300))]
    rows = sharding.sharded(documents(spark, texts, CLASHES), F.coalesce(F.length("text"), F.lit(0)) + 1, 4).collect()
    assert len(rows) == len(texts)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_shards_split_only_groups_that_no_shard_can_hold(spark):
    copies = {"small": 40, "near a shard": 190, "more than a shard": 700}
    texts = [*((i, prose(i)[:100]) for i in range(1070)), *((None, t.ljust(100)) for t, n in copies.items() for _ in range(n))]
    rows = sharding.sharded(documents(spark, texts), F.length("text"), 10).collect()
    held = {t: len({r.shard for r in rows if r.text.strip() == t}) for t in copies}
    assert held["small"] == held["near a shard"] == 1 and held["more than a shard"] >= 3
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(10)]
    assert sum(sizes) == 200_000 and max(abs(n - 20_000) for n in sizes) <= 19_000


def test_shards_of_no_rows(spark):
    assert sharding.sharded(documents(spark, []), F.length("text"), 4).count() == 0


# URLs

def test_url_parts_rules_and_verdicts(spark):
    cases = [("https://WWW.Example.com/en/1?a=b", "www.example.com", "/en/1", "www.example.com/en/"),
             ("http://a.example.com/en/x#y", "a.example.com", "/en/x", "example.com/en/"), ("x://example.com", "example.com", "", None),
             ("http://b.net/es/?q", "b.net", "/es/", "net/es/"), ("http://notcom/", "notcom", "/", None),
             ("no scheme", "", "", None), (None, "", "", None), ("", "", "", None), ("http://c.com/?u=http://d.net/es/", "c.com", "/", "com/")]
    frame = spark.createDataFrame([(c[0],) for c in cases], "url string")
    got = {r.url: (r.host, r.path, r.rule) for r in urls.with_rule(urls.with_parts(frame)).collect()}
    assert got == {c[0]: c[1:] for c in cases}


def test_url_features_equal_plain_counts(spark):
    texts = ["https://a-b.example.com/x/y1?q=1&r=2#z", "http://c.net", "no scheme 12", "", None, "http://" + "é9/" * 20_000]
    rows = urls.with_parts(spark.createDataFrame([(t,) for t in texts], "url string"))
    known = spark.createDataFrame([("com", 0.25)], "_suffix string, _share double")
    for r in urls.with_features(rows, known, 0.5).collect():
        url = r.url or ""
        counts = [url.count(c) / len(url) for c in set(url)]
        assert tuple(r["_of"]) == pytest.approx((
            len(url), len(r.host), r.host.count("."), len(re.findall("/[^/]", r.path)), len(re.findall("[0-9]", url)) / max(len(url), 1),
            url.count("-") / max(len(url), 1), -sum(p * math.log2(p) for p in counts), len(re.findall("[?&][^=&#]+=", url)),
            0.25 if r.host.endswith("com") else 0.5)), url[:50]


def test_url_filter_keeps_columns_that_clash_with_its_own(spark):
    names = [*urls.FEATURES, "probability", "prediction", "rawPrediction", "features"]
    rows = [(f"http://h{i % 7}.org/{i % 2}", float(i % 2)) for i in range(40)]
    table = urls.with_parts(spark.createDataFrame([*rows, rows[0]], "url string, label double")).withColumns({c: F.lit(c) for c in names})
    found = urls.judged(table.withColumn("blocked", F.lit("x")), table, trees=2).collect()
    assert len(found) == 41 and all(r[c] == c for r in found for c in names) and {r.blocked for r in found} <= {True, False}
    nothing = table.where("false")
    assert urls.judged(nothing, table, trees=2).count() == 0 and not any(r.blocked for r in urls.judged(table, nothing).collect())


def test_trees_learn_labelled_urls(spark):
    rng = random.Random(5)
    rows = [(f"http://{'x' * rng.randint(3, 9)}.org/{'9' * 12 if bad else 'page'}{i}", float(bad)) for i in range(300) for bad in [i % 2]]
    labelled = urls.with_parts(spark.createDataFrame(rows, "url string, label double"))
    found = urls.judged(labelled, labelled.where("length(url) % 3 != 0"), trees=3).where("length(url) % 3 = 0").collect()
    assert sum(r.blocked == (r.label == 1) for r in found) >= 0.95 * len(found) > 0
    assert not urls.judged(labelled, labelled.limit(0)).where("blocked").count()


# Totals

def test_rollup_counts_each_batch_once(spark, tmp_path):
    totals = rollup.TokenRollup(spark, str(tmp_path / "totals"))
    change = "action string, source string, lang string, tokenizer string, tokens long, former_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "v1", 5, None), ("insert", "a", "en", "v1", 7, None), ("insert", None, None, "v1", None, None)], change)
    second = spark.createDataFrame([("delete", "a", "en", "v1", 5, None), ("revise", "a", "en", "v1", 9, 7), ("other", "a", "en", "v1", 9, 7)], change)
    assert totals.apply("1", first) and not totals.apply("1", first) and totals.apply("2", second)
    assert rollup.TokenRollup(spark, str(tmp_path / "totals")).apply("2", second) is False
    assert sorted(totals.totals().collect(), key=str) == sorted([("a", "en", "v1", 1, 9), (None, None, "v1", 1, 0)], key=str)


# Repeated passages

def test_repeated_passages_are_cut(spark):
    rng = random.Random(6)
    fresh = lambda: " ".join(f"word{rng.randrange(10**6)}" for _ in range(9)) + ". "
    passage = "".join(fresh() for _ in range(6))
    texts = [*ODD[:4], (10, fresh() + passage + fresh()), (11, fresh() * 1 + passage + fresh()), (12, "".join(fresh() for _ in range(9)))]
    rows = {r.doc_id: r for r in spans.trimmed(documents(spark, texts, CLASHES)).collect()}
    assert list(rows) == [11] and rows[11].kept_in == [10]
    assert rows[11].text == texts[5][1].replace(passage, "")


def test_repeated_passages_are_cut_to_their_last_sentence(spark):
    rng = random.Random(7)
    sentence = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n)) + ". "
    passages = ["".join(map(sentence, sizes)) for sizes in ((31, 15, 4, 10, 4), (4, 10, 4, 15, 31), (9, 9, 9), (40, 1, 1, 1))]
    own = [(sentence(30), sentence(30)) for _ in range(2 * len(passages))]
    texts = [(i, own[i][0] + passages[i // 2] + own[i][1]) for i in range(len(own))]
    rows = {r.doc_id: r.text for r in spans.trimmed(documents(spark, texts)).collect()}
    assert rows == {i: "".join(own[i]) for i in range(1, len(own), 2)}


def test_repeated_passages_of_few_long_sentences_are_cut(spark):
    rng = random.Random(8)
    sentence = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n)) + ". "
    pair, single, licence = sentence(30) + sentence(25), sentence(60), sentence(12) + sentence(12)
    own = [sentence(30) for _ in range(8)]
    texts = [(0, own[0] + pair + own[1]), (1, own[2] + pair + own[3]), (2, pair), (3, own[4] + single), (4, single + own[5]),
             (5, own[6] + licence), (6, own[7] + licence)]
    rows = {r.doc_id: r.text for r in spans.trimmed(documents(spark, texts)).collect()}
    assert rows == {1: own[2] + own[3], 2: "", 4: own[5]}


def test_a_text_does_not_repeat_itself_behind_blanks(spark):
    lines = [" ".join(f"{c}{i}" for i in range(12)) for c in "abc"]
    texts = [(1, "\n" + ". ".join(lines)), (2, ".\n\x1c\n".join(lines).upper())]
    assert [len(spans.sentences(t)) for _, t in texts] == [3, 3]
    assert not spans.trimmed(documents(spark, texts[:1])).count()


# Pipeline

def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in out]
    assert 0.5 * docs.count() < len(ids) == len(set(ids)) and all(r.round_trip for r in out)


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_stages_take_odd_and_empty_tables(spark, data_root, name):
    docs = documents(spark, ODD if name == "odd" else [])
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, f"{data_root}/sf0.001")
        assert (out.count() == 0) == (name == "empty")
        assert stage is corpus_pipeline.token_ids or out.columns == docs.columns


def test_digests(spark):
    row = bpe.token_digests(documents(spark, [(1, "a b")]), bpe.default_vocabulary()).first()
    assert row.n_tokens == 2 and row.decoded_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert os.path.exists(bpe.default_vocabulary())
