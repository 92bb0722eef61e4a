"""Operators for training text on small tables, against plain Python. All texts and identifiers are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendwatch.llm import bpe, language, mixing, near_duplicates, personal_data, quality, repeated_text, token_counts

ODD_TEXTS = [None, "", " \n", "a", "Σας ΟΔΟΣ İ ﬁ ½", "a\x1cb \x85c", "aaaaaaa aaaa", "<|endoftext|>abc<|endoftext|", "日本語 中文", "x" * 3000, "don't I'LL 12345"]
SCHEMA = "doc_id long, text string, lang string, rate string"


def words(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice([*"abdeilmnorstu"], random.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a null id, copies and near copies; ``rate`` clashes with a name that an operator uses."""
    base = words(1, 200)
    rows = [(i, t, None, "r") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", None, "r"), (None, "b", "xx", "r")]
    rows += [(100, base, "xx", "r"), (101, base, "xx", "r"), (102, base + " more", "xx", "r"), (103, words(2, 200), "xx", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_bpe_round_trip_equals_library(docs):
    definition = bpe.read_definition()
    library = token_counts.library_tokenizer(definition)
    rows = bpe.decode_ids(bpe.encode_texts(docs, definition, ["text"]), definition).select("row.text", "ids", "decoded").collect()
    counted = token_counts.count_tokens(docs, definition, ["text"]).select("row.text", "n_tokens").collect()
    assert len(rows) == len(counted) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False)) for r in counted)


@pytest.mark.parametrize(("chunk", "overlap"), [(40, 4), (100, 60), (1000, 8)])
def test_chunked_counts_equal_whole_counts(chunk, overlap):
    library = token_counts.library_tokenizer(bpe.read_definition())
    for text in [words(3, 300), "x" * 500 + " " + words(4, 50), "y" * 900, "a  b\n\n" * 100]:
        assert token_counts.count_in_chunks(library, text, chunk, overlap) == len(library.encode(text, add_special_tokens=False))


def test_near_duplicates_equal_brute_force(spark, docs):
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    base = words(5, 120).split(" ")
    for n in range(12):  # a family with more and more words replaced
        texts[200 + n] = " ".join(w if i % 40 >= n else f"new{i}" for i, w in enumerate(base))

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    frame = spark.createDataFrame([*texts.items(), (None, "b")], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(frame).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row.doc_id is not None:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), least[row.doc_id], least[row.doc_id] == row.doc_id)
    kept = near_duplicates.drop_near_duplicates(frame.withColumn("dropped_id", F.lit(1)))
    assert kept.count() == len(set(least.values())) + 1


def test_repeated_strings_equal_brute_force(spark):
    shared, own = words(6, 120)[:600], [words(n, 100) for n in range(7, 12)]
    texts = [own[0] + shared + own[1], shared[100:550] + own[2], "é" * 300, own[3], own[3], "ab" * 300, None, shared[:399] + own[4]]
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for b in data:
        for p in range(len(b) - 399):
            seen[b[p : p + 400]] = seen.get(b[p : p + 400], 0) + 1
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in repeated_text.remove_repeated_text(frame, ["doc_id"]).select("row.doc_id", "kept", "n_removed").collect():
        b = data[row.doc_id]
        gone = {q for p in range(len(b) - 399) if seen[b[p : p + 400]] > 1 for q in range(p, p + 400)}
        assert row.n_removed == len(gone)
        assert bytes(row.kept) == bytes(x for i, x in enumerate(b) if i not in gone)


def test_personal_data_by_format_and_context(spark):
    seeds = [(i, f"as agreed write to person{i}@mail.example soon") for i in range(30)]
    texts = [*seeds, (50, "as agreed write to person77(at)mail.example soon"), (51, "call +1 (375) 555-4393 or 10.0.0.256 or 10.0.0.7"), (52, None), (None, "a@b.co"), (53, "4111 1111 1111 1111")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    assert [tuple(s) for s in rows[51].base] == [(1, 40, 48), (3, 5, 22)]
    assert [tuple(s) for s in rows[53].base] == [(2, 0, 19)] and rows[52].spans == []
    assert rows[50].base == [] and [tuple(s) for s in rows[50].spans] == [(0, 19, 43)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(frame).collect()}
    assert masked[50] == "as agreed write to [email] soon" and masked[None] == "[email]" and masked[52] is None
    assert masked[51] == "call [phone] or 10.0.0.256 or [ip]"


def test_numbers_with_spaces_and_lists_teach_patterns(spark):
    # all numbers and addresses are made up for the test
    texts = [(i, f"as agreed please ring +1 (375) 555-43{i} soon") for i in range(10, 40)]
    texts += [(i, f"from a{i}@mail.example or b{i}@mail.example today") for i in range(40, 70)]
    texts += [(1, "as agreed please ring 555-0199 soon"), (2, "from a2@mail.example or b2(at)mail.example today")]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert rows[1].base == [] and [tuple(s) for s in rows[1].spans] == [(3, 22, 30)]
    assert [tuple(s) for s in rows[2].spans] == [(0, 5, 20), (0, 24, 42)]


def test_patterns_are_learned_to_the_end_of_a_chain(spark):
    """Each pattern has enough known values only once the pattern before it has labelled one."""
    rows = [(f"pattern {n}", f"seed-{n}-{i}", 0) for n in range(6) for i in range(9)] + [("pattern 0", "seed-0-9", 0)]
    rows += [(f"pattern {n}", f"link-{k}", None) for n in range(6) for k in (n - 1, n) if k >= 0]
    trusted = personal_data.bootstrap(spark.createDataFrame(rows, "context string, value string, kind int"))
    assert {(r.context, r.kind) for r in trusted.collect()} == {(f"pattern {n}", 0) for n in range(6)}


def test_languages_on_held_out_documents(spark, sf001, docs):
    found = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    share = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97
    odd = language.predict_language(docs, language.learn_languages(docs), docs.columns).select("row.text", "lang_pred", "score").collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in language.predict_language(docs, {}, ["doc_id"]).collect()} == {"und"}


def test_documents_stay_when_no_language_is_known(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in docs.collect() if any(c.isalpha() for c in r.text or ""))


def test_quality_on_held_out_documents(spark, sf001, docs):
    found = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    share = found.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert share > 0.9
    assert {r.score for r in quality.score_quality(docs, None, ["doc_id"]).collect()} == {0.5}


def test_mixing_reaches_its_targets(spark, sf001, docs):
    mixed = mixing.document_mix(spark, sf001)
    sums = mixed.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col(f"p_{d}")) for d in mixing.DOMAINS]).first()
    assert [s / sum(sums) for s in sums] == pytest.approx(mixing.TARGET_SHARES, abs=0.03)
    assert mixed.agg(F.min("rate")).first()[0] >= 0
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.mix_documents(docs, nothing, docs.columns).select("row.*").columns == docs.columns


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    definition = bpe.read_definition()
    assert bpe.decode_ids(bpe.encode_texts(empty, definition, ["doc_id"]), definition).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_text.remove_repeated_text(empty, ["doc_id"]).count() == 0
    assert personal_data.mask_personal_data(empty).count() == 0
    assert language.predict_language(empty, language.learn_languages(empty), ["doc_id"]).count() == 0


def test_mixing_knows_the_domain_of_documents_it_did_not_learn_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    apart = language.held_out("doc_id", 3, 1)
    weights = mixing.learn_domains(docs, labels.where(~apart))
    true = mixing.label_domains(labels.where(apart)).withColumnRenamed("id", "doc_id")
    found = mixing.domain_posteriors(docs.join(true, "doc_id"), weights, ["domain"]).select("row.domain", "posterior").toPandas()
    right = found.posterior.map(lambda p: int(np.argmax(p))) == found.domain
    assert right.groupby(found.domain).mean().ge([0.95, 0.8, 0.6]).all()


def test_mixing_ends_when_a_target_is_out_of_reach(spark):
    # made-up posteriors: nothing belongs to the second domain alone, so its share stays above its target
    rows = [(100, [0.5, 0.5, 0.0]), (0, [1.0, 0.0, 0.0])]
    members = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    use, reached = mixing.fit_rates(members)
    assert reached.tolist() == pytest.approx([0.5, 0.5, 0.0])
    assert all(r[0] >= 0 for r in members.select(use).collect())
    assert mixing.fit_rates(members.limit(0))[1].sum() == 0
