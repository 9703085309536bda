"""Corpus operators against brute force on small made-up texts, odd rows included."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from ragtrace.llm import boosting, language, main_text, mixing, neighbours, ngram_join, packing, personal_data, quality_classifier, quality_rules, secret_scan

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, rank int, label string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_texts():
    """Made-up texts: plain ones, near and exact copies, repeats, blanks and a very long one."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(10, 80))) for _ in range(40)]
    for t in texts[:10]:
        w = t.split()
        w[len(w) // 2] = "CHANGED"
        texts += [" ".join(w), t, t.upper()]
    line = " ".join(word() for _ in range(12))
    texts += [f"{line}\n{line}\r\n{line}", "ab " * 7, None, "", " \t\n", "one", "one", "two words", "# * | < >" * 9, "x" * 5000, " ".join(word() for _ in range(20000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("b", "a", None, "c")[i % 4], None, 0.5, 1, "x") for i, t in enumerate(sample_texts())]
    rows += [rows[3], rows[3], (None, "text without an id", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def findings(spark):
    rows = [(f'token = "{zlib.crc32(b"%d" % i):08x}{i:012d}a"', "src", 1) for i in range(60)] + [(f"commit {zlib.crc32(b'%d' % i):08x}{i:012d}a ok", "docs", 0) for i in range(60)]
    return spark.createDataFrame(rows, "text string, path string, label int")


def test_empty_tables_give_empty_results(spark, docs):
    none, pages, vectors = docs.limit(0), spark.createDataFrame([], "page_id long, url string, html string"), spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        quality_rules.rule_verdicts(none),
        quality_classifier.score_quality(none, labels(spark)),
        quality_classifier.keep_quality(none, labels(spark)),
        ngram_join.near_duplicates(none),
        ngram_join.drop_near_duplicates(none),
        mixing.mix_sources(none),
        mixing.mixed_documents(none),
        personal_data.find_personal_data(none),
        secret_scan.scan_secrets(none, findings(spark).limit(0)),
        main_text.extract_main_text(pages),
        language.identify_languages(pages, none),
        neighbours.nearest(vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_rules_count_as_plain_python_does(docs):
    def expected(text):
        w, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        times = collections.Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    want = collections.Counter((r.doc_id, *expected(r.text)) for r in docs.collect())
    got = quality_rules.rule_verdicts(docs).collect()
    assert collections.Counter(tuple(r)[:6] for r in got) == want
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in got)


def test_quality_is_learned_and_held_out_rows_are_ranked(spark):
    rng = random.Random(5)
    text = lambda good: " ".join("".join(rng.choices("abcdefg", k=5)) + ("" if good else "###") for _ in range(40))
    rows = [(i, text(i % 4 > 0)) for i in range(400)]
    scored = quality_classifier.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels(spark, [(i, int(i % 4 > 0), 0) for i in range(400)])).collect()
    held = [r for r in scored if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored) and len(held) > 80
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in held]) > 0.97


def brute_components(rows):
    sets = []
    for r in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m.group().lower(), r.text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(r.doc_id, least.get(root(i), r.doc_id))
    return collections.Counter((r.doc_id, len(sets[i]), least.get(root(i))) for i, r in enumerate(rows))


@pytest.mark.parametrize("pivots", [1, 16])
def test_similarity_join_finds_every_component(docs, pivots):
    """With one pivot, long lists are settled by the later comparisons."""
    got = ngram_join.near_duplicates(docs, pivots=pivots).select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, got)) == brute_components(docs.collect())


def test_one_document_of_each_component_stays(docs):
    components = {key[2] for key in brute_components(docs.collect()) if key[1]}
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [r.doc_id for r in kept.collect() if words_of(r.text)]
    assert collections.Counter(got) == collections.Counter(components)


def test_mix_meets_targets_and_repeats_rows(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)
    total, by_source = sum(r["size"] for r in rows), collections.defaultdict(list)
    for r in rows:
        assert r.taken == r.repeats * r["size"] and 0 <= r.repeats <= 3
        by_source[r.source].append(r)
    sizes = {s: sum(r["size"] for r in v) for s, v in by_source.items()}
    targets, weight = {}, {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    while open_sources := [s for s in sizes if s not in targets]:
        share = (total - sum(targets.values())) / sum(weight[s] for s in open_sources)
        full = {s: 3 * sizes[s] for s in open_sources if share * weight[s] > 3 * sizes[s]}
        targets |= full or {s: share * weight[s] for s in open_sources}
    for s, v in by_source.items():
        assert v[0].target == pytest.approx(targets[s])
    assert mixing.mixed_documents(docs).count() == sum(r.repeats for r in rows)


def test_packing_keeps_every_token_in_place(docs):
    tokenizers = pytest.importorskip("tokenizers")
    encoder = tokenizers.Tokenizer.from_file(TOKENIZER)
    encoder.encode_special_tokens = True
    want = collections.Counter((r.doc_id, np.array(encoder.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for r in docs.collect())
    rows = packing.pack(packing.token_pieces(docs.where("doc_id is null or doc_id <> 3"), TOKENIZER)).collect()
    found, places = collections.defaultdict(bytes), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.start)):
        assert len(r.ids) == 4 * r.length <= 4096
        found[r.doc_id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    assert all((i, ids) in want for i, ids in found.items() if i is not None)
    for p in places.values():
        assert [at for at, _ in sorted(p)] == [0, *itertools.accumulate(n for _, n in sorted(p))][:-1]
    assert len(places) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_packed_corpus_can_be_read_as_text(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    texts = {1: "a first text", 2: "another, longer text " * 400, 3: ""}
    rows = corpus_pipeline.packing(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "").collect()
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = packing.byte_encoder(f.read())
    ids = {i: np.frombuffer(b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i), "<u4") for i in texts}
    assert {i: encoder.decode(v[:-1].tolist()) for i, v in ids.items()} == texts
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_packing_plan_uses_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 40, 129)
    counts[0] = 0
    used = collections.Counter()
    for n, lengths in packing.packing_plan(counts, 128):
        assert sum(lengths) <= 128
        for v in lengths:
            used[v] += n
    assert [used[v] for v in range(129)] == counts.tolist()


def test_personal_data_follows_the_strict_patterns(spark):
    """The addresses and numbers are made up for the test."""
    texts = ["write to a.b@x.example.com, or @x or c@d", "at 10.0.0.256 and 1.2.3.4.5.6.7.8", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112", "call +1 (017) 555-7713.", "+1 2", None, "@" * 3000 + "a@b.c"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.valid for r in rows] == ["email:9:26", "ip:18:25,ip:26:33", "card:4:23", "phone:5:22", "", "", "email:3000:3005"]
    assert personal_data.redact(spark.createDataFrame([(1, texts[3])], "doc_id long, text string")).first().text == "call <phone>."


@pytest.mark.parametrize("known", [0, 300])
def test_personal_data_in_looser_forms_is_redacted(spark, known):
    """The addresses and numbers are made up for the test."""
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    strict = [f"we saw {rng.choice(('a', 'b.c', 'xy'))}{i}@mail{i % 7}.example.com and +1 ({rng.randint(200, 999)}) 555-{digits(4)} or 10.{i % 256}.3.{i % 99} then 4111 1111 1111 1111 end" for i in range(known)]
    loose = {
        "ask jane.doe [at] example [dot] com. Then go": "ask <email>. Then go",
        "ask jane at example dot org today": "ask <email> today",
        "ring (743) 555-3824 or 743.555.3825, soon": "ring <phone> or <phone>, soon",
        "pay by 4111.1111.1111.1111 now": "pay by <card> now",
        "host 10 . 0 . 0 . 17.": "host <ip>.",
    }
    plain = ["on 2024-01-10 or 17.05.2019", "from 1998-2004", "meet (at) 10.30", "number 4111.1111.1111.1112 is wrong", "look at example.com", "part 1 . 2 . 300 . 4"]
    texts = [*loose, *plain, *strict]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert [got[i] for i in range(len(loose) + len(plain))] == [*loose.values(), *plain]
    spans = {r.doc_id: (r.valid, r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == ("", "email:4:35")


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(2).random((600, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.5)).astype(float)
    assert ((boosting.BoostedTrees().fit(x[:400], y[:400]).predict(x[400:]) > 0.5) == y[400:]).mean() > 0.95


def test_forest_separates_secrets_from_look_alikes(spark):
    """The values are made up for the test."""
    docs = spark.createDataFrame([(1, 'x token = "0a1b2c3d4e5f60718293a" y', "src"), (2, "commit 0a1b2c3d4e5f60718293a ok", "docs"), (3, None, None)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secret_scan.scan_secrets(docs, findings(spark)).collect()}
    assert found[1].is_secret and not found[2].is_secret and 3 not in found and found[1].value == "0a1b2c3d4e5f60718293a"


def test_short_and_plain_secrets_are_judged(spark):
    """The values are made up for the test."""
    rng = random.Random(9)
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    secrets = lambda: [f"password={pick('abcdefgh23456789', 12)}", f"db_pwd: {pick('qwertzuiopkjhg', 20)}", f"api_key = '{pick('0123456789', 24)}'"]
    plain = ["the password protection works", "a secret garden there", "mode = default"]
    known = [(t, "src", 1) for _ in range(40) for t in secrets()] + [(t, "src", 0) for _ in range(40) for t in plain]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(secrets() + plain)], "doc_id long, text string, source string")
    got = {(r.doc_id, r.is_secret) for r in secret_scan.scan_secrets(docs, spark.createDataFrame(known, "text string, path string, label int")).collect()}
    assert got == {(i, i < 3) for i in range(6)}


def test_main_text_drops_template_and_roles(spark):
    page = lambda i: f'<html><head><title>t</title></head><body><nav>menu {i}</nav><div>Shared notice</div><div><p>Story {i} &amp; more<br>second  line</div><div class="comments">c {i}</div><footer>f</footer></body></html>'
    rows = [(i, "http://a.example/x", page(i)) for i in range(9)] + [(20, None, None), (21, "http://b.example", ""), (22, "http://b.example", "<article><h1>A</h1>b<script>x</script></article><p>c")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more second line" for i in range(9)} | {20: "", 21: "", 22: "A b"}


def main_texts(spark, pages):
    rows = [(i, "http://a.example/x", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_story_outside_of_teaser_articles_is_kept(spark):
    story = lambda i: f"Story {i} goes on for quite a while and says {i * i} things"
    page = lambda i: f"<body><div>Shared notice</div><div><p>{story(i)}</p><p>{story(i + 50)}</p></div><article>Teaser {i}</article></body>"
    got = main_texts(spark, map(page, range(9)))
    assert all(f"{story(i)} {story(i + 50)}" in got[i] and "Shared" not in got[i] for i in range(9))


def test_template_is_found_beside_empty_and_stub_pages(spark):
    page = lambda i: f"<body><div class=top><p>Shared notice</p></div><div class=story><p>Story {i}</p></div></body>"
    other = lambda i: f"<body><section class=x><p>Other {i}</p><p>Same end</p></section></body>"
    got = main_texts(spark, ["", " ", "<body>gone</body>", *map(page, range(3, 20)), *map(other, range(20, 30))])
    assert got == {0: "", 1: "", 2: "gone"} | {i: f"Story {i}" for i in range(3, 20)} | {i: f"Other {i}" for i in range(20, 30)}


def test_template_is_found_behind_long_and_shifted_lists(spark):
    end = "<div>Same line one</div><div>Same line two</div><h4>Same line three</h4>"
    page = lambda i: f"<body>{'<div>New</div>' if i % 2 else ''}<div><p>Same start</p></div>{''.join(f'<p>{i} {k}</p>' for k in range(1400 if i == 7 else i + 1))}{end}</body>"
    got = main_texts(spark, map(page, range(12)))
    assert all(got[i].removeprefix("New ") == " ".join(f"{i} {k}" for k in range(1400 if i == 7 else i + 1)) for i in range(12))


def test_pairing_is_the_best_one_however_it_is_computed(monkeypatch):
    rng = np.random.default_rng(8)
    for n, m in ((1, 9), (7, 5), (12, 30)):
        w = rng.integers(0, 4, (n, m))
        best = np.zeros((n + 1, m + 1), int)
        for i, j in itertools.product(range(n), range(m)):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + w[i, j])
        for grid in (4, 1 << 20):
            monkeypatch.setattr(main_text, "MAX_GRID", grid)
            pairs = sorted(main_text._best_pairs(n, m, lambda i: w[i]))
            assert sum(w[i, j] for i, j in pairs) == best[-1, -1]
            assert all(a[0] < b[0] and a[1] < b[1] for a, b in itertools.pairwise(pairs))


def test_page_language_uses_all_evidence(spark):
    known = spark.createDataFrame([("the cat and the dog with the hat", "en"), ("der hund und die katze mit dem hut", "de"), (None, "en"), ("x", None)], "text string, lang string")
    rows = [(1, "http://a.example/1", "<html lang=de>the dog and the cat"), (2, "http://a.example/de/2", "<html lang='de'><p>und die katze mit dem hund"), (3, None, None)]
    got = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), known).collect()}
    assert got[1].text_lang == "en" and got[2].lang == "de" and got[3].lang in ("de", "en") and len(got) == 3


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    x = np.float32(rng.normal(size=(60, 16))[rng.integers(0, 60, 900)] + 0.3 * rng.normal(size=(900, 16)))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (None, x[0].tolist()), (7, x[7].tolist())]
    got = collections.defaultdict(dict)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect():
        got[r.query_id][r.rank] = (r.vec_id, r.score)
    hits, exact = 0, np.float64(x) @ np.float64(x).T
    for q in range(0, 900, 20):
        best = [i for i in np.lexsort((np.arange(900), -exact[q])) if i != q][:20]
        assert sorted(got[q]) == list(range(1, 21)) and all(s == pytest.approx(exact[q][i], abs=1e-9) for i, s in got[q].values())
        hits += len(set(best) & {i for i, _ in got[q].values()})
    assert len(got) == 45 and hits >= 0.9 * 900


def test_page_texts_do_not_depend_on_how_references_travel(spark):
    page = lambda i: f"<html><body><div><p>Same line on all pages</p></div><div><p>Story {i} told &amp; done</p><p>part {i * i}</p></div></body></html>"
    rows = [(i, f"http://{'busy' if i % 4 else 'quiet'}.example/{i}", page(i)) for i in range(40)] + [(3, None, None), (3, "http://busy.example/3", page(3))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [sorted(map(tuple, main_text.extract_main_text(pages, max_broadcast=n).collect()), key=str) for n in (0, 1 << 20)]
    assert texts[0] == texts[1]
    assert len(texts[0]) == len(rows)
    assert (7, "http://busy.example/7", "Story 7 told & done part 49") in texts[0]
