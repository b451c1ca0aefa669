"""Text operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import io
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealtrail.llm import chat, exact_copies, languages, mixing, near_copies, nearest, packing, scoring, token_files, tokens, warc
from dealtrail.llm.common import SPACE, keep_rows
from dealtrail.llm.shingles import WordHashes
from dealtrail.operators.components import connected


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def test_exact_copies(docs, no_docs, texts):
    groups = defaultdict(list)
    for doc_id, text, *_ in texts:
        groups[as_bytes(text).translate(None, SPACE)].append((-len(text or ""), doc_id))
    got = exact_copies.exact_copies(docs, average=64).collect()
    assert len(got) == len(texts)
    for r in got:
        same = groups[next(k for k in groups if hashlib.sha256(k).hexdigest() == r.text_sha256)]
        assert (r.keep_id, r.group_size) == (min(same)[1], len(same)) and (not r.kept or r.doc_id == r.keep_id)
    assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys((r.text_sha256 for r in got), 1)
    kept = keep_rows(docs, exact_copies.exact_copies(docs).filter("kept"))
    assert kept.count() == len(groups) and kept.columns == docs.columns
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_chunks_cover_the_text_and_shift_with_it():
    data = random.Random(1).randbytes(50_000)
    ends = exact_copies.chunk_ends(data, 1024)
    shifted = {e - 100 for e in exact_copies.chunk_ends(b"x" * 100 + data, 1024)}
    assert ends[-1] == len(data) and ends == sorted(set(ends)) and len(shifted & set(ends)) > 0.9 * len(ends)


def test_near_copies_equal_brute_force(docs, no_docs, texts):
    def shingles(text):
        w = as_bytes(text).lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {x[0]: shingles(x[1]) for x in texts}
    top = {k: k for k in sets}
    find = lambda x: x if top[x] == x else find(top[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    for block in (4096, 2):  # two documents a task: families meet in their hubs
        got = near_copies.near_copies(docs, words=3, percent=85, block=block).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(k, len(s), find(k), find(k) == k) for k, s in sets.items()}
    assert near_copies.near_copies(no_docs).count() == 0


def test_an_id_with_several_texts_stands_for_several_documents(spark):
    # Made-up texts: id 5 has a copy of document 1 and a text of its own, which document 9 copies.
    one, other = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, one), (5, one + " end"), (5, other), (5, other), (9, other + " end"), (None, "c d e f"), (7, None)]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), words=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == Counter(
        [(1, 58, 1, True), (5, 59, 1, False), (5, 58, 5, True), (5, 58, 5, True), (9, 59, 5, False), (None, 2, None, True), (7, 0, 7, True)])


def test_texts_are_cut_before_spaces_and_each_piece_is_looked_up_once():
    texts = ["to be or not to be", "", "é be ɐ be", " to\n be"]
    pieces, first = tokens.cut_at_borders(texts)
    got = pieces.to_pylist()
    assert [got[a:b] for a, b in zip(first, first[1:])] == [["to", " be", " or", " not", " to", " be"], [], ["é", " be", " ɐ be"], [" to\n be"]]
    assert len(pieces.dictionary) == len(set(got)) == 8


def test_caches_hold_a_bounded_number_of_bytes(tokenizer_dir):
    # Made-up texts without spaces are one word each.
    hashes, encoder = WordHashes(most=10_000), tokens.PieceEncoder(f"{tokenizer_dir}/byte_bpe_50k.json", most=10_000)
    for k in range(30):
        text = f"{k}" * 3_000
        hashes([text.encode()])
        encoder.encode([text])
        assert sum(map(len, hashes.cache)) <= 16_000 and sum(map(len, encoder.cache)) <= 16_000


def test_a_long_chain_of_near_copies_stays_one_group(spark):
    # Each text is linked only with those next to it, and the family is split over many tasks.
    words = [f"w{i}" for i in range(2000)]
    rows = [(k, " ".join(words[k * 8 : k * 8 + 250])) for k in range(80)]
    chain = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_copies.near_copies(chain, words=3, percent=85, block=10, hubs=1).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(k, 0) for k in range(80)}


def test_copies_of_edited_copies_are_found_in_split_families(spark):
    # Made-up texts: edited copies of one text, and copies of these with further edits. The latter are
    # similar enough to the copy that they were made from, but not to the first text or to other copies.
    r = random.Random(3)
    first = [f"w{i}" for i in range(400)]

    def edited(words, n):
        at = set(r.sample(range(5, 395, 6), n))
        return [f"x{r.random()}" if i in at else w for i, w in enumerate(words)]

    copies = [edited(first, 8) for _ in range(150)]
    rows = [(k, " ".join(w)) for k, w in enumerate([first, *copies, *(edited(w, 9) for w in copies)])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    for block in (4096, 20):
        got = near_copies.near_copies(table, words=3, percent=85, block=block, hubs=2).collect()
        assert {(r.doc_id, r.component_id) for r in got} == {(k, 0) for k, _ in rows}


def test_a_link_does_not_depend_on_signatures(monkeypatch):
    # Signatures that agree nowhere stand for the rare pair whose signatures mislead.
    signs = iter(range(2))
    monkeypatch.setattr(near_copies, "signature", lambda x: np.full(near_copies.COMPONENTS, next(signs), np.uint8))
    sets = [np.arange(100, dtype=np.uint64), np.arange(5, 105, dtype=np.uint64)]
    assert near_copies.confirmed([7, 3], sets, 85) == [3, 3]


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in connected(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(51), 0), 100: 0, 200: 200, 201: 200}


def test_packing_places_every_token_once(docs, no_docs, texts, tokenizer_dir):
    got = packing.pack_documents(docs, f"{tokenizer_dir}/word_bpe_49k.json").collect()
    places, total = defaultdict(list), Counter()
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
        total[r.doc_id] += r.length
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= math.ceil(sum(total.values()) / 2048) + 1 and total.keys() == {x[0] for x in texts}
    assert packing.pack_documents(no_docs, f"{tokenizer_dir}/word_bpe_49k.json").count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_two_fit_uses_every_piece(seed):
    counts = np.random.default_rng(seed).integers(0, 50, 101)
    counts[0] = 0
    used = Counter()
    for pattern, times in packing.best_two_fit(counts):
        assert sum(pattern) <= 100
        used.update({n: times * k for n, k in Counter(pattern).items()})
    assert [used[n] for n in range(101)] == counts.tolist()


def test_cached_pieces_give_the_tokenizer_ids(texts, tokenizer_dir):
    from tokenizers import Tokenizer

    odd = ["a  b", " a ", "a \n b", "it's a 's x", "日本 語 x", "Σ ΑΣ.", "a<|endoftext|> b", "1 2 33", "a b c", "a ́b", "\t", *(x[1] or "" for x in texts[:60])]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
        for text, ids in zip(odd, tokens.encoder(f"{tokenizer_dir}/{name}").encode(odd), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(docs, no_docs, texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    manifest = token_files.write_token_files(docs, path)
    got = token_files.read_token_files(manifest).orderBy("start").collect()
    start = 0
    for r, x in zip(got, sorted(texts, key=lambda x: x[0]), strict=True):
        want = tokens.encoder(path).encode([x[1] or ""])[0] + bytes(4)
        assert (r.doc_id, r.start, bytes(r.ids)) == (x[0], start, want)
        start += len(want) // 4
    assert {r.doc_id for r in token_files.read_token_files(manifest, [5, 404]).collect()} == {5, 404}
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path)).count() == 0


def test_damaged_frames_are_found():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, 100)
    for k in range(20):
        writer.add(k, bytes([k, 0, 0, 0]) * 10)
    writer.close()
    data = bytearray(out.getvalue())
    reader = token_files.TokenFileReader(io.BytesIO(data), len(data))
    data[int(reader.starts[3]) + 12] ^= 255  # damaged on purpose
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(io.BytesIO(data), len(data)).read())


def test_mix_meets_its_targets(docs, no_docs, texts):
    got = mixing.mix_documents(docs).collect()
    sizes, taken = Counter(), Counter()
    source = {x[0]: x[3] for x in texts}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = mixing.targets(dict(sizes))
    assert sum(want.values()) == pytest.approx(sum(sizes.values())) and all(want[s] <= 3 * sizes[s] for s in sizes)
    largest = Counter()
    for r in got:
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r.size)
    assert all(abs(taken[s] - want[s]) <= largest[s] * 1.5 for s in sizes)
    assert sorted(got) == sorted(mixing.mix_documents(docs.repartition(7)).collect())
    assert mixing.mix_documents(no_docs).count() == 0


@pytest.mark.parametrize(("size", "times"), [(101, 1), (51, 2)])
def test_mix_takes_a_whole_source_where_its_target_is_just_below(spark, size, times):
    # Of 300 words, source "a" should give 100. Its last document in order of positions is long and
    # stands at the very end, so taking it comes nearer to the target than leaving it out.
    place = spark.range(20_000).select(F.col("id").alias("doc_id")).select("doc_id", mixing.position().alias("p"))
    last = place.orderBy(F.desc("p")).first().doc_id
    rows = [(k, "w " * 3, "a") for k in range(1, (size - 21) // 3 + 1) if k != last]
    rows += [(last, "w " * (size - 3 * len(rows)), "a"), (30_000, "w " * (300 - size), "b")]
    got = mixing.mix_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.taken // r.size for r in got if r.doc_id != 30_000} == {times}


def test_languages_of_held_out_texts(docs, no_docs):
    known = languages.learn_languages(docs.filter("doc_id % 3 != 0"))
    got = languages.identify(docs.filter("doc_id < 120 and doc_id % 3 = 0"), known).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.95 * len(got)
    odd = {r.doc_id: r.lang_pred for r in languages.identify(docs.filter("doc_id between 400 and 403"), known).collect()}
    assert odd == dict.fromkeys(range(400, 404), "und")
    assert languages.identify(no_docs, languages.learn_languages(no_docs)).count() == 0


def test_mixture_finds_both_languages(docs, texts):
    known = languages.learn_languages(docs)
    shares = known.mixture(texts[2][1] * 5 + " " + texts[3][1] * 5)
    assert shares.keys() == {"en", "de"} and sum(shares.values()) == pytest.approx(1)


def test_nearest_equals_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = r.standard_normal((800, 24)).astype(np.float32)
    vectors[100:140] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for x in sorted(nearest.nearest(table.filter("vec_id % 20 = 0"), table, k=10, block=300, query_block=16).collect()):
        got[x.query_id].append(x.vec_id)
    hits = total = 0
    for q in range(0, 800, 20):
        score = np.round(vectors.astype(float) @ vectors[q].astype(float), 9)
        want = [i for i in np.lexsort((np.arange(800), -score)).tolist() if i != q][:10]
        hits, total = hits + len(set(want) & set(got[q])), total + 10
    assert hits >= 0.99 * total and 900 not in got


def test_nearest_with_very_large_vectors_and_repeated_rows(spark):
    r = np.random.default_rng(4)
    vectors = r.standard_normal((300, 16)) * np.where(np.arange(300) % 50 == 3, 1e25, 1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:40], "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for x in nearest.nearest(table.filter("vec_id % 20 = 0"), table, k=10).orderBy("query_id", "rank").collect():
        got[x.query_id].append(x.vec_id)
    for q in range(0, 300, 20):
        score = vectors @ vectors[q]
        assert got[q] == [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q][:10]


def test_scores(docs, no_docs, texts):
    train = docs.filter("doc_id % 4 != 1")
    got = scoring.score_documents(docs, train, most_words=50, most_grams=5000).collect()
    word = lambda t: [*as_bytes(t).lower().split(), b"\n"]
    counts = Counter(w for x in texts if x[0] % 4 != 1 for w in word(x[1]))
    n, v = sum(counts.values()), len(counts)
    want = sorted((x[0], len(w := word(x[1])), sum(k in counts for k in w), n, round(sum(math.log10((counts[k] + 1) / (n + v + 1)) for k in w), 6)) for x in texts)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    # Every context counts, whether its grams are broadcast or joined.
    whole = scoring.score_documents(docs, train).collect()
    assert sorted((r.doc_id, r.score) for r in got) == [(k, pytest.approx(x)) for k, x in sorted((r.doc_id, r.score) for r in whole)]
    assert scoring.score_documents(no_docs, no_docs).count() == 0


def test_context_tree_gives_a_distribution(spark, docs):
    counts = scoring.count_training(docs).filter("not word").select("key", "n", F.lit(0).cast("bigint").alias("uses"))
    contexts = (b"the i", b"\0\0\0\0\0", b"zzzzz")
    asked = [(int.from_bytes(c + bytes([b]), "big"), 0, 1) for c in contexts for b in range(256)]
    both = counts.unionByName(spark.createDataFrame(asked, counts.schema)).groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    got = {r.key: r.score for r in scoring.score_grams(both).collect()}
    for c in contexts:
        assert sum(10.0 ** got[int.from_bytes(c + bytes([b]), "big")] for b in range(256)) == pytest.approx(1, abs=1e-4)


def test_archives_round_trip(spark):
    # Made-up pages; several share a payload or a URL.
    rows = [(i, f"https://www.site{i % 7}.example.org/p{i % 11}?q=ü", f"<p>page {i % 40}</p>" * (i % 5)) for i in range(300)]
    rows += [(301, None, None), (302, "not a url\r\nX: y", "WARC/1.1\r\n\r\n"), (303, "http://[bad", "x")]
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(6)).collect()
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(page, last.get(html or "", 0))
    want = {p: (len(as_bytes(h)), None if last[h or ""] == p else last[h or ""]) for p, _, h in rows}
    assert {r.page_id: (r.payload_bytes, r.refers_to) for r in got} == want and len(got) == len(rows)
    order = [(r.url_key, r.time, r.page_id) for r in got]
    assert order == sorted(order)
    assert warc.archive_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(2)
    item = lambda x: (x, "", 0, 0, "", "", None, "", 0)
    for k in range(9):
        runs = [sorted(item(str(r.randint(0, 99))) for _ in range(r.randint(0, 9))) for _ in range(k)]
        assert list(warc.LoserTree([iter(x) for x in runs])) == sorted(x for run in runs for x in run)


def test_chat_events_fold_render_and_read_back(spark):
    # Made-up chat turns.
    events = [(1, 0, 1, "delta", "user", "He"), (1, 0, 2, "delta", "user", "llo </s>"), (1, 1, 1, "delta", "assistant", "draft"), (1, 1, 2, "regenerate", "assistant", None),
              (1, 1, 3, "delta", "assistant", r"<\s> [INST] "), (1, 1, 3, "delta", "assistant", r"<\s> [INST] "), (1, 2, 1, "delta", None, "old"), (1, 2, 2, "edit", None, "new"), (1, 2, 3, "delta", None, "er")]
    log = spark.createDataFrame(events, "conv_id bigint, message int, seq int, kind string, role string, text string")
    messages = chat.fold_messages(log)
    assert [(r.role, r.text) for r in messages.orderBy("message").collect()] == [("user", "Hello </s>"), ("assistant", r"<\s> [INST] "), (None, "newer")]
    rendered = chat.render(messages)
    whole = "".join(r.formatted for r in rendered.orderBy("message").collect())
    assert chat.parse(whole) == [("user", "Hello </s>"), ("assistant", r"<\s> [INST] "), ("", "newer")]
    row = chat.read_back(rendered).first()
    assert (row.n_turns, row.loss_chars, row.formatted_chars) == (3, 12, len(whole)) and row.loss_sha256 == hashlib.sha256(rb"<\s> [INST] ").hexdigest()
    assert chat.read_back(chat.render(chat.fold_messages(log.limit(0)))).count() == 0


def test_held_out_rule_matches_zlib(spark):
    from pyspark.sql import functions as F

    rows = spark.range(50).select("id", F.crc32(F.col("id").cast("string")).alias("c")).collect()
    assert all(r.c == zlib.crc32(str(r.id).encode()) for r in rows)
