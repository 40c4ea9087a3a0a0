"""The text operators on small made-up tables, against brute-force versions and exact round trips."""

from __future__ import annotations

import base64
import collections
import hashlib
import itertools
import math
import os
import random

import numpy as np
import pandas as pd
import pytest
import xxhash
import zstandard

import corpus_pipeline
from cladewise.llm import exact_dedup, mixing, packing, quality, queries, repeats, secret_labels, secrets, simhash, token_counts, tokenizers, toxicity, warc
from tests.conftest import data_dir

COLUMNS = "doc_id long, text string, source string, digest string, size long, id string"
WORDS = "the river runs along old stones and green hills while people walk under tall trees near bright water".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, nulls, empty texts, a long text and a long word; ids in no order."""
    base = [prose(i, 30 + 40 * (i % 5)) for i in range(12)]
    shared = prose(99, 90)
    odd = [None, "", " \n", "A" * 3000, prose(7, 9000), base[0], base[0].upper(), base[1] + " end", "x " + shared, shared + " y", "é中🙂 <|endoftext|> <s>"]
    return dict(enumerate(base + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash", -1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_packing_round_trip(docs, texts, empty):
    vocabulary = queries.vocabulary("byte_bpe_50k.json")
    rows = packing.pack(docs, vocabulary, size=64).collect()
    pieces, windows = collections.defaultdict(dict), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        windows[r.sequence_id].append((r.offset, r.length))
    whole = tokenizers.ByteEncoder(vocabulary).whole
    for i, text in texts.items():
        assert sum((ids for _, ids in sorted(pieces[i].items())), []) == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(empty, vocabulary).count() == 0


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b"])
def test_long_blanks_have_the_library_s_ids(text):
    encoder = tokenizers.ByteEncoder(queries.vocabulary("byte_bpe_50k.json"))
    assert encoder.encode(text).tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]


def test_token_counts_equal_whole_encoding(docs, texts, empty, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    model = queries.vocabulary("piece_bpe_32k.model")
    want = SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: (len((t or "").encode()), len(want.encode(t or ""))) for i, t in texts.items()}
    assert token_counts.count_tokens(empty, model).count() == 0
    monkeypatch.setattr(tokenizers, "SLICE_CHARS", 7)
    odd = ["a  b c\n d", " x ▁y z ", "one two  three four", ""]
    assert tokenizers.PieceCounter(model).count(odd) == [len(want.encode(t)) for t in odd]


def test_exact_copies(docs, texts, empty):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").encode().lower()].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(k).hexdigest()) for k, g in groups.items() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(empty).count() == 0


def brute_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_against_all_pairs(docs, texts, empty):
    prints = {i: brute_fingerprint(t or "") for i, t in texts.items()}
    least = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            least[i] = min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", least[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_links_join_every_pair_within_reach(spark, scratch_dir, distance):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(7))}) for c in centres for _ in range(25)})
    root = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (a ^ b).bit_count() <= distance)
            changed, root[a] = changed or low != root[a], low
    df = spark.createDataFrame([(simhash.signed(p),) for p in prints], "print long")
    found = {r.node: r.root for r in simhash.components(simhash.near_links(df, distance), os.path.join(scratch_dir, "c")).collect()}
    groups = lambda of: {frozenset(p for p in prints if of(p) == r) for r in {of(p) for p in prints}}
    assert groups(lambda p: found.get(simhash.signed(p), simhash.signed(p))) == groups(root.get)


def test_repeats_against_all_passages(docs, texts, empty):
    length, data = 400, {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    for r in repeats.remove_repeats(docs, length).collect():
        d, gone = data[r.doc_id], np.zeros(len(data[r.doc_id]), bool)
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = True
        assert bytes(r.kept) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert len(r.spans) == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
    assert repeats.remove_repeats(empty, length).count() == 0


def test_texts_are_handed_on_in_small_parts():
    text = random.Random(1).randbytes(1 << 20)
    first = np.array([0, 10, 1000])
    rows = [(i, zstandard.compress(text), *((first, first + 5) if i % 2 else (None, None))) for i in range(20)]
    parts = list(repeats.cut_passages([pd.DataFrame(rows, columns=["id", "bytes", "first", "last"])], 400))
    assert max(sum(map(len, part["kept"])) for part in parts) <= 5 << 20
    got = pd.concat(parts)
    assert list(got["id"]) == list(range(20)) and set(got["n_bytes"]) == {1 << 20}
    assert list(got["kept"]) == [text[415:1000] + text[1405:] if i % 2 else text for i in range(20)]


def test_mix_meets_its_targets(spark, docs, texts, empty):
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(5)).collect())
    many = spark.createDataFrame([(i, prose(i, 20 + i % 50), f"s{i % 4}") for i in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mix(many).collect()
    for source in {(r.source_size, r.target) for r in mixed}:
        assert sum(r.taken for r in mixed if (r.source_size, r.target) == source) == pytest.approx(source[1], abs=100)
    assert mixing.mix(empty).count() == 0


def test_source_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", "a", 1000), ("b", "b", 10), ("c", "c", 990)], "source_key string, source string, source_size long")
    got = {r.source_key: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": pytest.approx(1970 / 4), "b": 30, "c": pytest.approx(1970 * 3 / 4)}


def test_archives_round_trip(spark, scratch_dir, texts):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x/{i}", t) for i, t in texts.items()], "page_id long, url string, html string")
    index = warc.write_archives(pages.repartition(2), os.path.join(scratch_dir, "warc"))
    got = {int(r.id): r for r in warc.read_records(index, os.path.join(scratch_dir, "warc")).collect()}
    for i, t in texts.items():
        body = (t or "").encode()
        first = min(j for j, other in texts.items() if (other or "").encode() == body)
        shared = len(body) >= 100 and first != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", str(first)) if shared else ("response", None))
        assert shared or got[i].payload == (t or "")
    assert warc.read_records(index.limit(0), scratch_dir).count() == 0


def test_archives_are_on_the_store_that_spark_uses(spark):
    places = {"/data/x y": "/data/x y", "file:/data/x": "/data/x", "file:///data/x": "/data/x", "s3a://pages/x": "s3://pages/x", "hdfs://name:8020/x": "hdfs://name:8020/x"}
    assert {p: warc.stored_at(spark, p) for p in places} == places
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    settings.set("fs.defaultFS", "viewfs://shared/")
    settings.set("fs.viewfs.mounttable.shared.link./data", "file:///tmp")
    try:
        assert warc.stored_at(spark, "/data/x") == "viewfs://shared/data/x"
    finally:
        settings.set("fs.defaultFS", before)


def test_quality_counts(docs, texts, empty):
    for r in quality.quality_verdicts(docs).collect():
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.quality_verdicts(empty).count() == 0


def test_toxicity_finds_altered_insults(spark):
    # Made-up sentences with mild insults.
    rows = [(i, prose(i, 30) + ([" blockhead", " nitwit"][i // 4 % 2] if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.train_toxicity(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), labels)
    tests = ["a real blockhead", "a block-head here", "what a b l o c k h e a d he is", "blockxhead there", prose(900, 40), "", None]
    docs = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [1, 1, 1, 1, 0, 0, 0]


def test_letters_of_other_scripts_stay_apart():
    # A mild insult, and a made-up word whose letters all stand five places further in the alphabet.
    values = toxicity.Landmarks(["дурак", "nitwit"]).similarities(["дурак", "йшхеп", "nitwit", "字漢語"])
    assert values == pytest.approx(np.array([[1, 0], [0, 0], [0, 1], [0, 0]]))


def brute_kernel(a: str, b: str) -> float:
    """Cosine of all subsequences of three letters within six, each weighted by 0.6 for every letter skipped."""

    def profile(word: str) -> dict[str, float]:
        found = collections.defaultdict(float)
        for i, j, k in itertools.combinations(range(len(word)), 3):
            if k - i < 6:
                found[word[i] + word[j] + word[k]] += 0.6 ** (k - i - 2)
        return found

    p, q = profile(a), profile(b)
    norm = math.sqrt(sum(x * x for x in p.values()) * sum(x * x for x in q.values()))
    return sum(x * q.get(key, 0) for key, x in p.items()) / norm if norm else 0.0


def test_only_words_near_one_landmark_are_compared_in_full():
    landmarks = toxicity.Landmarks(["nitwit", "blockhead", "dunce", "clod", "witless"])
    words = ["blockheads", "nitwits", "dunces", "witblockdun", "blonitclodwi", "window", "headwit"]
    alike = landmarks.similarities(words).max(axis=1)
    assert [words[i] for i in landmarks.close(words)] == [w for w, value in zip(words, alike, strict=True) if value >= toxicity.FLOOR]


def test_kernel_against_all_subsequences(monkeypatch):
    # Made-up words around mild insults.
    landmarks = ["nitwit", "blockhead", "dunce"]
    words = ["nitwit", "nxitwit", "blockheads", "block", "dunes", "ab", "nitwitnitwitnitwit", "river", "duncedunceduncex"]
    want = np.array([[brute_kernel(w, mark) for mark in landmarks] for w in words])
    model = toxicity.Landmarks(landmarks)
    assert model.similarities(words) == pytest.approx(want, abs=1e-5)
    monkeypatch.setattr(toxicity, "SLICE", 7)
    assert np.array([model.long_word(w) for w in words]) == pytest.approx(want, abs=1e-5)


def test_secret_filter(spark):
    # Made-up keys and hashes.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    text = lambda i: f"my token = {key(i)} ok" if i % 2 else f"see commit {key(i)} there"
    docs = spark.createDataFrame([(i, text(i), i % 2) for i in range(80)], "doc_id long, text string, label int")
    found = secrets.candidates(docs)
    model = secrets.train_secret_filter(found.withColumn("label", found["id"] % 2))
    new = spark.createDataFrame([(1, text(1001)), (2, text(1002)), (3, None), (4, ""), (5, prose(1, 50))], "doc_id long, text string")
    rows = secrets.scan_secrets(new, model).collect()
    assert {(r.doc_id, r.is_secret) for r in rows} == {(1, True), (2, False)}
    assert all(r.value == text(1000 + r.doc_id)[r.start : r.start + 40] for r in rows)


@pytest.fixture(scope="module")
def secret_filter(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    return secrets.train_secret_filter(secret_labels.labelled_findings(docs))


def found_among(spark, model, texts: list[str]) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in secrets.scan_secrets(docs, model).filter("is_secret").collect()}


def test_filter_accepts_secrets_in_any_case_and_form(spark, secret_filter):
    code = hashlib.sha1(b"made up").hexdigest()
    # Made-up secrets, then harmless texts.
    secret = [
        f'A,!! TOKEN = "{code.upper()}"!! B',
        f'so token = "{code}" it is',
        "GITHUB=ghp_a8Kd02mXq7Lw5Zr91TbVn3YcPe6HsUj4Gf0D",
        f'api_key: "{code[:32]}"',
        "PASSWORD=hT5kw92LmQ",
        "password=Tr0ub4dor&3",
    ]
    harmless = [f"see commit {code} there", "call 4929123412341234 now", "password: required", "sha256: " + code]
    assert found_among(spark, secret_filter, secret + harmless) == set(range(len(secret)))


def test_filter_on_forms_it_never_learned_from(spark, secret_filter):
    # Made-up findings: none of these forms is among the training findings.
    letters = lambda i, n: (base64.b64encode(hashlib.sha512(str(i).encode()).digest()).decode().translate(str.maketrans("+/=", "xYz")))[:n]
    secret = ["Authorization: Bearer {}", "mysql --pwd={} --host db", "AWS_SECRET_ACCESS_KEY={}", "xoxb-12345678-{}", "credentials: {}"]
    harmless = ["etag {} in the cache", "build {} passed", "see /docs/pages/{}.html", "the invoice {} is paid", "uuid {} of the row"]
    texts = [form.format(letters(i, 30 + i % 9)) for i in range(20) for form in secret]
    clean = [form.format(hashlib.md5(str(i).encode()).hexdigest()) for i in range(20) for form in harmless]
    found = found_among(spark, secret_filter, texts + clean)
    caught = len([i for i in found if i < len(texts)])
    assert caught >= 0.9 * len(texts) and len(found) - caught <= 0.1 * len(clean)


def test_secret_candidates_hold_whole_assigned_values(spark):
    # Made-up passwords and keys.
    values = {
        "log in with password=%s now": "Tr0ub4dor&3",
        "PASSWORD = '%s'": "x1!",
        'é🙂 {"db_password" :  "%s", "b": 1}': "four words and @",
        "secretKey: %s, next": "onlylettersinthisverylongkey",
        "keys: api_token: %s": "a@b",
        'token = "%s" ok': "0123456789abcdef0123",
        "password=first token=%s": "second;1",
    }
    texts = [form % value for form, value in values.items()]
    docs = spark.createDataFrame(list(enumerate([*texts, "the monk said: go", "password", "token =", None])), "doc_id long, text string")
    found = sorted((r.id, r.start, r.value) for r in secrets.candidates(docs).collect())
    want = [(i, t.index(v), v) for i, (t, v) in enumerate(zip(texts, values.values(), strict=True))]
    assert found == sorted([*want, (6, 9, "first")])


def test_pipeline_tells_rows_with_one_id_apart(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 300)
    schema = "doc_id long, text string, source string"
    rows = spark.createDataFrame([(1, a, "s"), (1, b, "s"), (2, a.upper(), "s"), (None, b, "s"), (None, c, "s"), (None, c, "s")], schema)
    kept = corpus_pipeline.drop_copies(spark, rows, "")
    assert sorted(r.text for r in kept.collect()) == sorted([a.upper(), b, c])
    near = spark.createDataFrame([(1, c, "s"), (1, c + " end", "s"), (1, a, "s"), (None, c + " x", "s")], schema)
    assert {r.text for r in corpus_pipeline.drop_near_copies(spark, near, "").collect()} >= {a}
    assert corpus_pipeline.drop_near_copies(spark, near, "").count() == 2
    many = spark.createDataFrame([(i // 2, prose(i, 20 + i % 50), f"s{i % 3}") for i in range(600)], schema)
    want = {(r.doc_id, r["size"], r.copies) for r in mixing.mix(many).collect() if r.copies}
    taken = collections.Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, many, "").collect())
    assert {(i, len(text.split()), n) for (i, text), n in taken.items()} == want


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, scratch_dir):
    # Made-up sentences with a mild insult.
    rows = [(i, prose(i, 60 + i % 9) + (" blockhead" if i % 5 == 1 else ""), f"s{i % 2}", f"d{i}", i) for i in range(150)]
    rows += [(200, None, None, None, None), (201, "", "s0", None, None), (202, rows[0][1].upper(), "s1", "copy", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, digest string, copies long")
    labels = spark.createDataFrame([(i, int(i % 5 == 1)) for i in range(150)], "doc_id long, toxic int")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        (labels if name == "full" else labels.limit(0)).write.parquet(f"{scratch_dir}/{name}/labels.parquet")
    original, kept = {r[0]: r for r in rows}, docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, f"{scratch_dir}/full").write.parquet(f"{scratch_dir}/{number}")
        kept = spark.read.parquet(f"{scratch_dir}/{number}")
        assert kept.columns == docs.columns
        assert all(tuple(r) == original[r.doc_id] for r in kept.collect())
        if number == 0:
            assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[0] % 5 != 1 or r[0] >= 150}
        if number == 1:
            assert 0 not in {r.doc_id for r in kept.collect()}
    packed = corpus_pipeline.run(spark, f"{scratch_dir}/full")
    ended = packed.filter("start + length = doc_tokens").groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in ended} == collections.Counter(r.doc_id for r in kept.collect())
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0
