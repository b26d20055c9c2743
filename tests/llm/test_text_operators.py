"""The text operators against plain Python on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm import (
    decontamination,
    language_id,
    repeated_bytes,
    secret_scan,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    token_blocks,
    toxicity,
)

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"word{k}" for k in range(60))
LONG = " ".join(f"long{k * 7919 % 5003}" for k in range(30_000))
TEXTS = [
    None, "", " \n\t", "one", "one", "Two words", PASSAGE, PASSAGE, PASSAGE + " tail", "head " + PASSAGE.replace("word30", "other"),
    "same " * 40, "same " * 40 + "end", LONG, "é ü " + PASSAGE, LONG.replace("long7", "short", 1), "a\x1cb c d",
]
SCHEMA = "doc_id long, text string, lang string, source string, size int, row string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, ["en", None, "de"][k % 3], ["a", "b", None][k % 3], k, "extra", None) for k, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return WORD.findall((text or "").encode())


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_simhash_groups_equal_brute_force(docs):
    def fingerprint(text):
        own = [x.lower() for x in words(text)]
        shingles = [b" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(x) for x in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    found = by_id(simhash_dedup.near_duplicate_groups(docs))
    assert [(found[k]["fingerprint"], found[k]["component_id"]) for k in range(len(TEXTS))] == [(f"{a:016x}", g) for a, g in zip(prints, group)]


def test_passages_of_earlier_documents_are_removed(docs):
    first = {}
    for k, text in enumerate(TEXTS):
        own = words(text)
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), k)
    found = by_id(substring_dedup.remove_repeated_passages(docs))
    for k, text in enumerate(TEXTS):
        own = words(text)
        covered = {at + j for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < k for j in range(13)}
        kept = b" ".join(x for j, x in enumerate(own) if j not in covered).decode()
        assert (found[k]["n_words"], found[k]["n_removed"], found[k]["kept_text"]) == (len(own), len(covered), kept)


def test_a_form_letter_keeps_its_own_word(spark):
    # Made-up letters that differ in one number; with this many, short hashes of them collide.
    count = 30_000
    letter = F.concat(F.lit("please note that your parcel with number "), F.col("id").cast("string"), F.lit(" will arrive here on monday morning"))
    docs = spark.range(count, numPartitions=8).select(F.col("id").alias("doc_id"), letter.alias("text"))
    found = substring_dedup.remove_repeated_passages(docs.unionAll(docs.limit(1).selectExpr("doc_id + 30000", "text")))
    assert [x["doc_id"] for x in found.where("n_removed > 0").collect()] == [count]


def test_repeated_strings_are_removed_everywhere(docs):
    texts = [(x or "").encode() for x in TEXTS]
    counts = Counter(x[at : at + 200] for x in texts for at in range(len(x) - 199))
    found = by_id(repeated_bytes.remove_repeated_bytes(docs))
    for k, text in enumerate(texts):
        covered = bytearray(len(text))
        for at in range(len(text) - 199):
            if counts[text[at : at + 200]] > 1:
                covered[at : at + 200] = b"\1" * 200
        kept = bytes(x for x, gone in zip(text, covered) if not gone)
        spans = len(re.findall(b"\1+", bytes(covered)))
        assert (found[k]["n_removed"], found[k]["n_spans"], bytes(found[k]["kept"])) == (len(text) - len(kept), spans, kept)


def test_tokens_make_an_exact_round_trip(spark, docs, tmp_path):
    path = token_blocks.default_tokenizer()
    token_blocks.write_tokens(docs, str(tmp_path / "tokens"), path)
    found, start, tokenizer = by_id(token_blocks.read_tokens(spark, str(tmp_path / "tokens"))), 0, Tokenizer.from_file(path)
    for k, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        data = b"".join(x.to_bytes(4, "little") for x in ids)
        assert (found[k]["start"], found[k]["n_tokens"], bytes(found[k]["ids"])) == (start, len(ids), data)
        start += len(ids)


def test_leaks_are_found_and_dropped(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, None), (3, ""), (4, "two words"), (5, "not in any text")], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in decontamination.contaminated_documents(docs, items).collect()}
    assert found == {(6, 1), (7, 1), (8, 1), (9, 1), (13, 1), (5, 4)}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {x["doc_id"] for x in kept.collect()} == set(range(len(TEXTS))) - {5, 6, 7, 8, 9, 13}


def test_mix_meets_targets_and_repeats_at_most_twice(spark):
    rows = [(k, "w " * (k % 50), "acz"[k % 3] if k % 7 else None) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.training_mix(source_mixing.sized_documents(docs, ["doc_id", "source"])).select("row.*", "*").collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    weights, caps = dict(zip(["a", "c", "z", None], (3, 1, 2, 3))), {k: 2 * v for k, v in sizes.items()}
    target, left, full = {}, 1.5 * sum(sizes.values()), set()
    while True:
        level = (left - sum(caps[k] for k in full)) / sum(weights[k] for k in sizes if k not in full)
        over = {k for k in sizes if k not in full and level * weights[k] > caps[k]}
        if not over:
            break
        full |= over
    target = {k: caps[k] if k in full else level * weights[k] for k in sizes}
    taken = Counter()
    for row in mixed:
        taken[row["source"]] += row["taken"]
        assert row["taken"] <= 2 * row["size"] and row["target"] == pytest.approx(target[row["source"]])
    assert all(abs(taken[k] - target[k]) <= 50 for k in sizes)


def test_curriculum_moves_a_source_to_the_end(spark):
    docs = spark.createDataFrame([(k, "w w", "ab"[k % 2]) for k in range(2000)], "doc_id long, text string, source string")
    order = [x["source"] for x in source_mixing.mix_documents(docs, weights=((1.0, 0.0), (0.0, 1.0)), total_share=1.0).collect()]
    assert order[:500].count("a") > 400 and order[-500:].count("b") > 400


def test_mix_job_follows_the_curriculum(spark, tmp_path):
    rows = [(k, "w w", "abc"[k % 3]) for k in range(6000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    mixed = source_mixing.source_mix_job(spark, str(tmp_path)).collect()
    firsts = [x["positions"][0] if x["positions"] else 2 for x in mixed]
    assert firsts == sorted(firsts) and sorted(x["doc_id"] for x in mixed) == list(range(6000))
    uses = sorted((at, "abc"[x["doc_id"] % 3]) for x in mixed for at in x["positions"])
    early, late = (Counter(source for _, source in part) for part in (uses[:1000], uses[-1000:]))
    assert early["a"] > 1.5 * late["a"] and late["b"] > 1.5 * early["b"] and late["c"] > 1.2 * early["c"]


def test_toxic_words_raise_the_score(spark):
    plain = [" ".join(f"{a}{b}" for a, b in zip("lorem ipsum dolor amet".split() * 5, str(hashlib.md5(str(k).encode()).hexdigest()))) for k in range(400)]
    rows = [(x + (f" grumblefoot {x[:9]} grumblefoot {x[9:15]}" if k % 4 == 0 else ""), int(k % 4 == 0)) for k, x in enumerate(plain)]
    model = toxicity.train(spark.createDataFrame(rows[:300], "text string, toxic int"))
    tested = spark.createDataFrame([*rows[300:], (None, 0), ("", 0)], "text string, toxic int")
    found = tested.select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    right = [(x["score"] >= toxicity.THRESHOLD) == bool(x["toxic"]) for x in found]
    assert sum(right) >= 0.95 * len(right) and all(0 <= x["score"] <= 1 for x in found)


def test_languages_are_told_apart(spark):
    model = language_id.train({"x": ["anu banu canu danu " * 20], "y": ["stil stol krit kral " * 20]})
    texts = spark.createDataFrame([("banu anu danu" * 9,), ("KRIT stol",), ("12 !",), (None,), ("",)], "text string")
    found = texts.select(language_id.language(F.col("text"), spark, model).alias("x")).select("x.*").collect()
    assert [x["lang_pred"] for x in found] == ["x", "y", "und", "und", "und"]


def test_languages_of_many_scripts_are_told_apart(spark):
    # Made-up languages: two for each of four alphabets, and two that share 400 ideographs.
    samples = {}
    for k, (first, size) in enumerate([(0x61, 26), (0x3B1, 17), (0x430, 32), (0x561, 38), (0x4E00, 400)]):
        for step in (3, 5):
            samples[f"{k}{step}"] = "".join(chr(first + j * step % size) + " " * (j % 7 == 6) for j in range(900))
    model = language_id.train({lang: [text] for lang, text in samples.items()})
    texts = spark.createDataFrame([(lang, text[300:380]) for lang, text in samples.items()], "lang string, text string")
    found = texts.select("lang", language_id.language(F.col("text"), spark, model)["lang_pred"].alias("found")).collect()
    assert [x["found"] for x in found] == [x["lang"] for x in found]


def test_every_run_of_a_word_is_a_finding(spark):
    # The keys below are made up for this test.
    key, other = "wJa1rXUtnFEMIK7MDENGbPxRfi", "ghp_" + "a1B2" * 9
    texts = [f"AWS_SECRET_ACCESS_KEY={key}", f'{{"first":"{key}","token":"{other}"}}', f"x\naws_secret_access_key = {key} {other}", "é" * 300 + " " + key]
    found = secret_scan.findings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [tuple(x) for x in found] == [
        (0, "", "AWS_SECRET_ACCESS_KEY"), (0, "AWS_SECRET_ACCESS_KEY=", key),
        (1, '{"first":"', key), (1, f'{{"first":"{key}","token":"', other),
        (2, "", "aws_secret_access_key"), (2, "aws_secret_access_key = ", key), (2, f"= {key} ", other),
        (3, "é" * 60 + " ", key),
    ]


def test_secrets_are_kept_and_long_words_are_not(spark):
    # The keys below are made up for this test.
    made_up = [f"the key AKIA{hashlib.md5(str(k).encode()).hexdigest()[:16].upper()} here" for k in range(30)]
    texts = [*made_up, *["an extraordinarily" + "long" * (k % 5) + " word" for k in range(60)], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = secret_scan.scored_findings(docs).where(F.col("score") >= 0.5).collect()
    assert sorted(x["doc_id"] for x in kept) == list(range(30))


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none, path = docs.limit(0), str(tmp_path / "none")
    items = spark.createDataFrame([], "item_id long, text string")
    token_blocks.write_tokens(none, path, token_blocks.default_tokenizer())
    results = [
        simhash_dedup.near_duplicate_groups(none), substring_dedup.remove_repeated_passages(none), repeated_bytes.remove_repeated_bytes(none),
        token_blocks.read_tokens(spark, path), decontamination.contaminated_documents(none, items), source_mixing.mix_documents(none),
        secret_scan.scored_findings(none), toxicity.drop_toxic(none, toxicity.train(spark.createDataFrame([], "text string, toxic int"))),
        none.select(language_id.language(F.col("text"), spark, language_id.train(language_id.sample_texts(none)))),
    ]
    assert [x.count() for x in results] == [0] * len(results)
    assert decontamination.drop_contaminated(docs, items).count() == len(TEXTS)


def test_mix_with_sources_of_weight_zero(spark):
    rows = [(k, "" if k < 4 else "some words here", "abcd"[k % 4]) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter()
    for row in source_mixing.training_mix(source_mixing.sized_documents(docs, ["doc_id", "source"]), weights=((0, 2), 0, 1, 1)).collect():
        taken[row["row"]["source"]] += row["taken"]
    assert taken["b"] == 0 and min(taken[x] for x in "acd") > 0
    assert source_mixing.mix_documents(docs, weights=(0,)).count() == 0


def test_many_findings_in_one_text_are_found_quickly(spark):
    keys = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(3_000)]  # made up for the test
    docs = spark.createDataFrame([(1, "token=" + " token=".join(keys))], "doc_id long, text string")
    found = secret_scan.findings(docs).collect()
    assert [x["finding"] for x in found] == keys
    assert found[0]["before"] == "token=" and found[1]["before"].endswith(" token=")
