"""Corpus operators against plain versions, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paddock.llm import bpe, components, embeddings, language, lines, mixing, quality, simhash, token_counts
from paddock.llm import toxicity, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _doc string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(seed: int, n: int, syllables: str = "ka lo mi ne ru ta vi so pe du") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(syllables.split()) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls everywhere, empty and long texts, copies, near copies, a repeated row, a clashing column."""
    shared = "  This Line is shared by MANY documents \t"
    long = made_up_text(1, 9000)
    near = made_up_text(2, 400)
    texts = [None, "", "  \n\n ", "one", "***", shared, f"{shared}\nown line of three\n{shared}", long, long,
             near, near + " tail", f"first\n{shared.lower()}\nÉtude über alles Ñ", "a\x00b \x85 c", "x" * 3000,
             "same words again and again " * 30]
    rows = [(i + 1, t, "en", f"s{i % 3}" if i % 5 else None, None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, near, None, None, None, None)], DOCS)


def plain_components(n: int, linked) -> list[int]:
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(5, 5), (7, 6), (6, 7)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 120), 100), 6: 6, 7: 6}


def test_simhash_groups_equal_all_pairs(spark, docs):
    rows = [r for r in simhash.near_duplicates(docs).collect()]
    assert len(rows) == docs.count()
    prints = [r.fingerprint & (2**64 - 1) for r in rows]
    root = plain_components(len(rows), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    least = defaultdict(list)
    for r, g in zip(rows, root):
        least[g].append(r.doc_id)
    for r, g in zip(rows, root):
        assert r.component_id == min(i for i in least[g] if i is not None)
    assert next(r.fingerprint for r in rows if r.doc_id == 1) == 0


def test_tree_finds_every_close_fingerprint(spark):
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(40)]
    prints = sorted({p ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for p in base for _ in range(12)})
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
    visits = table.select("fingerprint", F.explode(simhash.leaves(F.col("fingerprint"), 2)).alias("leaf"))
    links = simhash.links_in_leaves(visits.repartition(3, "leaf").sortWithinPartitions("leaf", "fingerprint"), 2)
    got = {x.node % 2**64: x.component % 2**64 for x in components.connected_components(links).collect()}
    root = plain_components(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    pairs = lambda key: {(a, b) for a in range(len(prints)) for b in range(a) if key(a) == key(b)}
    assert pairs(lambda i: got.get(prints[i], prints[i])) == pairs(lambda i: root[i])


def test_shared_lines_stay_with_the_first_document(docs):
    key = lambda x: x.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})
    rows = docs.collect()
    holders = defaultdict(set)
    for r in rows:
        for x in (r.text or "").split("\n"):
            holders[key(x)].add(r.doc_id or 2**63)
    want = Counter()
    for r in rows:
        all_lines = (r.text or "").split("\n")
        keep = [x for x in all_lines if len(key(x)) < 10 or min(holders[key(x)]) == (r.doc_id or 2**63)]
        want[r.doc_id, len(all_lines), len(all_lines) - len(keep), "\n".join(keep), r["_doc"]] += 1
    got = lines.dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", "kept_text", "_doc").collect()
    assert Counter(map(tuple, got)) == want


def test_long_texts_have_several_bitmap_words(spark):
    shared = [f"shared line number {i}" for i in range(300)]
    own = [x if i % 3 else f"own {x}" for i, x in enumerate(shared)]
    table = spark.createDataFrame([(1, "\n".join(shared)), (2, "\n".join(own))], "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in lines.dedup_lines(table).collect()}
    assert got == {1: "\n".join(shared), 2: "\n".join(x for x in own if x.startswith("own"))}


def test_text_statistics_equal_plain_counts(docs):
    got = Counter(tuple(r)[:6] for r in quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        w = WORD.findall(text)
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        count = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(5)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        want[r.doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(covered)] += 1
    assert got == want


def test_quality_rejects_junk_and_keeps_prose(spark):
    prose = [made_up_text(i, 120) + "." for i in range(60)]
    junk = ["*** ".join(made_up_text(100 + i, 120).split()) + "$$$" for i in range(8)]
    table = spark.createDataFrame(list(enumerate(prose + junk)), "doc_id long, text string")
    kept = {r.doc_id for r in quality.judge_quality(table).where("kept").collect()}
    assert kept == set(range(60))


def test_mix_comes_near_its_targets(spark):
    r = random.Random(4)
    rows = [(i, f"s{i % 7}" if i % 7 else None, r.randint(0, 60) * (1 + i % 7)) for i in range(3000)]
    table = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, size long")
    got = mixing.mix_sources(table, [5, 2, 1]).collect()
    assert len(got) == len(rows) + 1 and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(table, [5, 2, 1]).collect()))
    taken, target, size = Counter(), {}, {}
    for x in got:
        assert 0 <= x.taken <= 2 * x.size
        taken[x.source] += x.taken
        target[x.source], size[x.source] = x.target, x.source_size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 2 * 420 and target[s] <= 2 * size[s] for s in target)


def test_url_rules_equal_plain_matching(spark):
    rules = [("org", "/", "allow"), ("a.org", "/es/", "block"), ("a.org", "/en/1", "block"), ("com", "/fr/", "allow")]
    urls = [None, "", "a.org/es/", "http://A.org/es/1?x", "http://b.a.org/en/12", "http://xa.org/es/", "https://a.org",
            "http://x.com/fr/", "http://com/fr/#a", "http://org", "http://org?/", "ftp://a.org/en/1://x", "http:///es/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls * 2)], "page_id long, url string, key string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in url_filter.filter_urls(pages, table).collect():
        rest = (r.url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path) == (host.lower(), path)
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_long_rule_lists_are_split_over_several_filters(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_BITS", 256)
    universe = spark.range(2000).selectExpr("CAST(id AS STRING) AS key")
    cascade = url_filter.Cascade(universe.where("key % 3 = 0"), universe)
    assert cascade.levels[0].parts > 1
    assert universe.where(cascade.contains(F.col("key")) != (F.col("key") % 3 == 0)).count() == 0


def test_vectors_link_as_all_pairs_do(spark):
    r = np.random.default_rng(5)
    centres = r.standard_normal((60, 16))
    x = [(c + r.standard_normal(16) * 0.12).tolist() for c in centres for _ in range(5)]
    x += [x[0], x[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i + 1, v) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = [np.array(v, np.float32).astype(float) if v and len(v) == 16 and None not in v else np.zeros(16) for v in x]
    unit = [v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else np.zeros(16) for v in unit]
    cosine = np.array(unit) @ np.array(unit).T
    root = plain_components(len(x), lambda a, b: a != b and cosine[a, b] >= 0.95)
    got = sorted(embeddings.near_duplicate_vectors(table).collect())
    links = [int((cosine[i] >= 0.95).sum() - (cosine[i, i] >= 0.95)) for i in range(len(x))]
    found = sum(g.n_links for g in got)
    assert all(g.n_links <= n for g, n in zip(got, links)) and found >= 0.99 * sum(links)
    assert sum(g.component_id != c + 1 for g, c in zip(got, root)) <= 2
    assert all(g.kept == (g.vec_id == g.component_id) for g in got)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def links_found(spark, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector as found and as all pairs give them."""
    x = x.astype(np.float32)
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    got = embeddings.near_duplicate_vectors(table).select("vec_id", "n_links").toPandas().sort_values("vec_id")
    u = unit(x.astype(float))
    want = [(u[i:i + 1000] @ u.T >= 0.95).sum(axis=1) - 1 for i in range(0, len(u), 1000)]
    return got["n_links"].to_numpy(), np.concatenate(want)


def test_large_families_keep_all_links(spark):
    x = np.random.default_rng(1).standard_normal((4000, 32))
    x[:2500] = x[0] + 0.05 * x[:2500]
    got, want = links_found(spark, x)
    assert want.sum() > 2400 * 2500 and (got == want).all()


def test_pairs_inside_a_dense_topic_are_found(spark):
    r = np.random.default_rng(2)
    x = unit(r.standard_normal((20_000, 64)))
    x[:6666] = unit(0.85**0.5 * x[0] + 0.15**0.5 * x[:6666])  # a third of all, at a mutual cosine of 0.85
    aside = r.standard_normal((666, 64))
    aside = unit(aside - (aside * x[:666]).sum(axis=1, keepdims=True) * x[:666])
    x[666:1332] = 0.955 * x[:666] + (1 - 0.955**2) ** 0.5 * aside
    got, want = links_found(spark, x)
    assert want.sum() >= 1332 and (got <= want).all() and got.sum() >= 0.998 * want.sum()


def test_languages_of_unseen_texts(spark):
    tongues = {"aa": "ka lo mi ne ru ta vi so pe du", "bb": "sch ung eit ach ver zu ber ein ö ß", "cc": "ción ado que mente rr ll os ez"}
    rows = [(i, made_up_text(i, 80, s), k, i < 60) for k, s in tongues.items() for i in range(90)]
    table = spark.createDataFrame([*rows, (900, None, "aa", True), (901, "12 *", None, False)],
                                  "doc_id long, text string, lang string, known boolean")
    got = language.identify_languages(table, table.where("known")).where("NOT known OR doc_id = 900").collect()
    assert all(r.lang_pred == (r.lang if r.lang and r.text else "und") and 0 <= r.score <= 1 for r in got)
    empty = language.identify_languages(table, table.limit(0)).select("lang_pred").distinct().collect()
    assert [r[0] for r in empty] == ["und"]


def test_languages_are_learnt_behind_a_shared_opening(spark):
    opening = made_up_text(7, 600, "zz yx qu wo")
    tongues = {"aa": "ka lo mi ne ru ta vi so pe du", "bb": "sch ung eit ach ver zu ber ein ö ß", "cc": "漢 字 語 言 文 章 学"}
    join = {"cc": ""}  # written without blanks
    rows = [(i, opening + " " + join.get(k, " ").join(made_up_text(i, 600, s).split()), k, i < 30)
            for k, s in tongues.items() for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, known boolean")
    got = language.identify_languages(table, table.where("known")).where("NOT known").collect()
    assert len(opening) > 2_000 and all(r.lang_pred == r.lang for r in got)


def test_longest_words_are_parsed_whole():
    model = language.train([(k, w.encode()) for k, s in (("aa", "ka lo mi ne ru ta vi so pe du"), ("bb", "sch ung eit ach ver"))
                            for w in made_up_text(1, 300, s).split()], 12_000)
    assert language.identify(model, ["kalomine" * 5000, "schungeit" * 5000, "", None, "7"])[:2][0][0] == "aa"


def test_toxic_words_are_found(spark):
    # The insults are made-up words.
    rows = [(i, made_up_text(i, 150) + (" grobnak zlurb vexpot" * 2 if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, table.where("doc_id < 300").select("doc_id", "toxic")).collect()}
    assert all(got[i].predicted == toxic for i, _, toxic in rows[300:])
    assert got[900].predicted == got[901].predicted == 0
    known = np.array([t for *_, t in rows[:300]])
    model = toxicity.train([t for _, t, _ in rows[:300]], known, np.ones(300))
    text = "Kalo mine grobnak rota zlurb."
    assert [text[a:b] for a, b, _ in model.spans(text)] == ["grobnak", "zlurb"]


def test_toxic_words_late_in_long_texts_are_learnt(spark):
    # The insults are made-up words; they stand behind 20,000 characters of harmless text.
    rows = [(i, made_up_text(i, 4500) + (" grobnak zlurb vexpot" * 20 if i % 2 else ""), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table, table.where("doc_id < 40").select("doc_id", "toxic")).collect()
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id >= 40)


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    field = toxicity.Field(rng.normal(size=(3, toxicity.LEVELS)), rng.normal(size=(2, 2)))
    texts = [rng.integers(1, toxicity.LEVELS, n) for n in (1, 5, 2, 7, 4)]
    level, first = toxicity.joined(texts)
    around = toxicity.neighbours(level, first)
    got, pairs = toxicity.marginals(field, around, first)
    pull, at = sum(field.emit[i][own] for i, own in enumerate(around)), 0
    for text in texts:
        n = len(text)
        weigh = lambda tags: np.exp(pull[at:at + n] @ tags + sum(field.move[i, j] for i, j in zip(tags, tags[1:])))
        every = [(np.array(tags), weigh(tags)) for tags in itertools.product((0, 1), repeat=n)]
        total = sum(w for _, w in every)
        assert np.allclose(got[at:at + n], sum(tags * w for tags, w in every) / total)
        assert np.allclose(pairs[1, 1, at + 1:at + n], sum(tags[1:] * tags[:-1] * w for tags, w in every) / total)
        at += n


def test_unmarked_texts_are_weighed_by_their_words(spark):
    # The insults are made-up words.
    rows = [(i, made_up_text(i, 150) + (" grobnak zlurb" * 2 if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (900, "Grobnak! kalo", None)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table, table.select("doc_id", "toxic"))
    assert len({r.score for r in got.where("doc_id % 5 > 0").collect()}) > 100
    assert [(s.start, s.end) for s in got.where("doc_id = 900").first().spans] == [(0, 7)]
    nothing = toxicity.score_toxicity(table.limit(0), table.select("doc_id", "toxic"))
    assert nothing.count() == 0
    unlabelled = toxicity.score_toxicity(table, table.limit(0).select("doc_id", "toxic"))
    assert [tuple(r) for r in unlabelled.select("score", "predicted").distinct().collect()] == [(0.0, 0)]


def test_token_counts_equal_the_encoder(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_file=path)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect())
    count = lambda t: len(encoder.encode(t))
    assert got == Counter((r.doc_id, len((r.text or "").encode()), count(r.text or ""), count(r.text or "") > 4096)
                          for r in docs.collect())


def test_encoding_equals_the_tokenizer_whole_and_in_pieces(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    for piece_chars in (32_768, 500):
        got = Counter(map(tuple, bpe.encode_documents(docs, path, piece_chars).collect()))
        assert got == want


def test_joins_agree_at_any_cut():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    r = random.Random(6)
    for k in range(120):
        text = "".join(r.choice(["abcdefghij", "ab", "é̀a日本", "!?'s're", "01 \n"][r.randint(0, k % 5)]) for _ in range(600))
        size = r.randint(9, 200)
        pieces = [text[i:i + size] for i in range(0, len(text), size)]
        got = bpe.concatenated(encoder, pieces, [encoder.tokens(p) for p in pieces])
        assert got.ids.tolist() == encoder.tokens(text).ids.tolist()


def test_pipeline_stages_keep_columns_and_survive_odd_rows(spark, docs):
    import corpus_pipeline

    for rows in (docs, docs.limit(0)):
        left = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, "")
            assert left.columns == docs.columns, name
        ids = {r[0] for r in corpus_pipeline.STAGES[-1][1](spark, left, "").select("doc_id").collect()}
        assert ids <= {r.doc_id for r in docs.collect()} - {1, 2, 3}


def test_documents_without_an_id_enter_the_mix(spark):
    import corpus_pipeline

    table = spark.createDataFrame([(None, "a b c", "s"), (None, "d e f", "s"), (7, "g h i", "s"), (8, "", "s")],
                                  "doc_id long, text string, source string")
    assert {r.text for r in corpus_pipeline.mix_by_source(spark, table, "").collect()} == {"a b c", "d e f", "g h i"}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    import corpus_pipeline

    a, b, c = (made_up_text(i, 300) for i in (11, 12, 13))
    rows = [(5, a), (5, b), (5, b), (6, a), (None, b), (None, c), (None, c)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, table, "").collect()
    assert Counter(map(tuple, left)) == Counter([(5, a), (5, b), (None, c)])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == lines.dedup_lines(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert mixing.mix_sources(none.select("doc_id", "source", F.lit(1).alias("size")), [1]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(vectors).count() == 0
