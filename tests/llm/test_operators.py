"""Training-data operators against brute force, on small tables that hold nulls, empty texts,
repeated rows and an extra column.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer, models
from pyspark.sql import functions as F

from reelrank.llm import extraction, fingerprints, jobs, line_dedup, mixing, packing, quality, simhash, token_counts, token_files, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
KIND = "doc_id long, text string, source string, hash int"


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "the", "ro", "li", "ké", "mu"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = made_up(1, 5000)
    texts = [None, "", " \n\t ", "one", made_up(2, 60), made_up(2, 60), made_up(2, 60) + " end", long, long, "a  b\n\nc\t* d."]
    texts += [made_up(k, 40) + "\n" + made_up(3, 30) for k in range(10, 30)]
    return [(k, t, None if k % 7 == 0 else f"s{k % 3}", 0) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def test_piece_counts_equal_a_greedy_tokenizer(docs, rows):
    pieces = {f" {p}" for p in ("an", "the", "anthe")} | {"the", "li", "kémul", "n", "ro", "t"}
    pieces = [p.encode() for p in pieces]
    vocabulary = {p.decode("latin-1"): k for k, p in enumerate({*pieces, *(bytes([b]) for b in range(256))})}
    greedy = models.WordPiece(vocabulary, unk_token="?", max_input_chars_per_word=10 ** 9, continuing_subword_prefix="")
    counter = token_counts.PieceCounter(pieces)
    for _, text, *_ in rows:
        for word in (text or "").encode().split()[:300]:
            assert counter[word] == len(greedy.tokenize(f" {word.decode('latin-1')}"))
    assert token_counts.count_pieces(docs, TOKENIZER).count() == len(rows)


def test_encoder_equals_whole_texts():
    with open(TOKENIZER, encoding="utf-8") as file:
        source = file.read()
    pick, parts = random.Random(3), ["a", "Über", "x1", "don't", "the.", ",", " ", " ", " ", "\n", "\n", "\t", "\xa0", "\x85", "\u3000", "\u200b", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(20_000)]
    whole = Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)
    assert token_files.Encoder(source, np.uint32).encode(texts) == [np.array(e.ids, np.uint32).tobytes() for e in whole]


def test_token_files_round_trip(spark, docs, rows, empty, scratch):
    files = token_files.write_token_files(docs, f"file://{scratch}/ids", TOKENIZER)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, files).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    stream = []
    for k, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[k]["start"], found[k]["n_tokens"]) == (start, len(ids))
        stream, start = stream + ids, start + len(ids)
    ids, mask = token_files.SequenceFile(f"{files[0][0]}.ids.arrow").sequence(0)
    assert ids[mask].tolist() == stream[:mask.sum()] and len(ids) == token_files.SEQUENCE
    assert token_files.write_token_files(empty, f"file://{scratch}/none", TOKENIZER) == []


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: int(r["fingerprint"], 16) for k, r in found.items()}
    root = {k: k for k in prints}
    for _ in prints:
        for a, b in combinations(sorted(prints), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    assert {k: r["component_id"] for k, r in found.items()} == root
    assert prints[3] == xxhash.xxh64_intdigest(b"one", 42) and prints[0] == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_per_group(docs).count() == len(set(root.values()))


def test_close_fingerprints_are_joined_over_steps(spark):
    rng, prints = random.Random(5), set()
    for _ in range(20):
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.add(at - 2 ** 64 if at >= 2 ** 63 else at)
            at ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long"), "fp").collect()
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2 for a, b in links)
    joined = {p: {p} for p in prints}
    for a, b in links:
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for p in joined[b]:
                joined[p] = joined[a]
    assert all(joined[a] is joined[b] for a, b in combinations(prints, 2) if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2)


def test_mix_meets_targets(docs, rows, empty):
    found = mixing.mix_report(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    total = found["size"].sum()
    by_source = found.assign(source=[rows[k][2] or "none" for k in found["doc_id"]]).groupby("source")
    assert abs(by_source["target"].first().sum() - 1.5 * total) < 1e-6 * total
    for _, part in by_source:
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= part["size"].max() / 2 + 1
    again = mixing.mix_report(docs.repartition(5)).toPandas().sort_values("doc_id")["taken"]
    assert again.tolist() == found.sort_values("doc_id")["taken"].tolist()
    assert mixing.mix(docs).count() == found["copies"].sum() and mixing.mix(empty).columns == empty.columns


def test_mix_prefers_documents_by_size(spark):
    sizes = [2000] + [10, 40] * 400
    docs = spark.createDataFrame([(k, "w " * n, "a", 0) for k, n in enumerate(sizes)], KIND)
    found = mixing.mix_report(docs).toPandas().assign(more=lambda d: d["copies"] - 1)
    # Half of the 22,000 words are missing after one whole copy; the largest document is certain.
    rate = (11_000 - 2000) / sum(n * n for n in sizes[1:])
    assert found.loc[found["size"] == 2000, "more"].tolist() == [1]
    for n in (10, 40):
        assert found.loc[found["size"] == n, "more"].mean() == pytest.approx(rate * n, abs=0.08)
    taken = mixing.mix(docs).groupBy("doc_id").count().toPandas().set_index("doc_id")["count"]
    assert taken.to_dict() == found.set_index("doc_id")["copies"].to_dict()


def test_packing_keeps_every_word_and_no_conflict(docs, rows, empty):
    found = packing.pack(docs, capacity=512, per_source=1, spread=0).toPandas()
    words = {k: len((t or "").encode().split()) for k, t, *_ in rows}
    assert found.groupby("doc_id")["length"].sum().to_dict() == words
    for _, held in found.groupby(["bin_group", "bin"]):
        held = held.sort_values(["offset", "length"])
        assert held["offset"].tolist() == [0, *held["length"].cumsum().tolist()[:-1]] and held["length"].sum() <= 512
        held = held[held["length"] > 0]
        texts, sources = [rows[k][1] for k in held["doc_id"]], [rows[k][2] for k in held["doc_id"]]
        assert len(set(texts)) == len(texts) and len(set(sources)) == len(sources)
    assert packing.pack(empty).count() == 0


def test_packing_equals_a_search_of_all_bins():
    rng = random.Random(4)
    items = pd.DataFrame([(k, rng.choice([0, 5, 30, 60, 90, 100]), rng.randrange(3), rng.randrange(60)) for k in range(300)],
                         columns=["id", "length", "source", "cluster"])
    found, bins = packing.pack_group(items, 100, per_source=2, spread=0), []
    for r in found.itertuples():
        def fits(held):
            real = [h for h in held if h.length]
            return sum(h.length for h in held) + r.length <= 100 and (not r.length or (
                sum(h.source == r.source for h in real) < 2 and all(h.cluster != r.cluster for h in real)))
        rooms = [100 - sum(h.length for h in held) for held in bins if fits(held)]
        if r.bin == len(bins):
            assert not rooms
            bins.append([])
        else:
            assert 100 - r.offset == min(rooms) and fits(bins[r.bin])
        bins[r.bin].append(r)


def test_packing_limits_a_source_by_its_share(spark):
    rare = [(k, made_up(k, 100), "rare" if k % 20 == 0 else f"s{k % 50}", 0) for k in range(100, 600)]
    found = packing.pack(spark.createDataFrame(rare, KIND)).where("doc_id % 20 = 0")
    assert found.groupBy("bin").count().toPandas()["count"].max() <= 3
    alone = spark.createDataFrame([(k, made_up(k, 300), "same", 0) for k in range(100, 130)], KIND)
    assert packing.pack(alone).select("bin").distinct().count() == 5


def test_empty_texts_share_sequences(spark):
    rows = [(k, None if k % 2 else " ", "a", 0) for k in range(200)] + [(k, made_up(k, 1000), "a", 0) for k in range(200, 204)]
    assert packing.pack(spark.createDataFrame(rows, KIND)).select("bin").distinct().count() == 2


def test_packing_parts_near_copies(spark, scratch):
    text = made_up(5, 900)
    rows = [(0, text, "a", 0), (1, text.rsplit(" ", 1)[0] + " end", "b", 0)]
    spark.createDataFrame(rows, KIND).write.parquet(f"{scratch}/documents.parquet")
    assert jobs.pack_documents(spark, scratch).select("bin").distinct().count() == 2


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_line_dedup_equals_all_pairs(spark, limit, empty):
    rng = random.Random(limit)
    lines = [made_up(k, 8)[:45] for k in range(12)]
    for line in list(lines):
        for n in (1, 2, 3):
            for _ in range(n):
                at = rng.randrange(len(line))
                line = rng.choice([line[:at] + "x" + line[at:], line[:at] + line[at + 1:], line[:at] + "y" + line[at + 1:]])
            lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join([*lines[k:k + 4], "", "short", f"short{k % 3}", " "]) for k in range(0, len(lines), 4)] + [lines[0], None, ""]
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            near = limit if len(line) >= 20 else 0
            if not line.strip() or all(edits(line, other) > min(near, limit if len(other) >= 20 else 0) for other in seen):
                kept.append(line)
            seen.append(line)
        expected.append(None if text is None else "\n".join(kept))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, line int")
    found = line_dedup.dedup_lines(docs, max_edits=limit, min_chars=20).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == expected
    assert line_dedup.dedup_lines(empty).count() == 0


def test_fingerprints_estimate_weighted_similarity(docs, rows, empty):
    found = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[4]["near_next"] == 1.0
    assert found[0]["fingerprint"] == "" and found[0]["near_next"] == 1.0 and found[2]["near_next"] == 0.0
    errors = []
    for k, text, *_ in rows[9:-1]:
        after = rows[k + 1][1]
        bags = [{w: t.split().count(w) for w in t.split()} for t in (text, after)]
        union = bags[0].keys() | bags[1].keys()
        low, high = (sum(f(bags[0].get(w, 0), bags[1].get(w, 0)) for w in union) for f in (min, max))
        errors.append(found[k]["near_next"] - low / high)
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12
    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_quality_rules(docs, rows, empty):
    found = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    for k, text, *_ in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 500 else set()
        assert (found[k]["n_words"], found[k]["n_repeat_words"]) == (len(words), len(covered))
        assert found[k]["word_chars"] == sum(len(w.decode()) for w in words)
    assert quality.repeated_words([b"a"] * 9) == 9 and not found[0]["kept"] and found[4]["kept"]
    assert quality.quality_report(empty).count() == 0 and quality.keep_good(docs).columns == docs.columns


def test_host_decides_on_documents_near_a_limit(spark):
    # 200 words and 40 symbols: within the usual limit of 0.3 a word, beyond the strict one of 0.1.
    near = made_up(1, 200) + " " + "#" * 40
    bad, good = made_up(2, 100) + "#" * 90, made_up(3, 100)
    rows = [(0, near, "poor", 0), (1, near, "fine", 0), (2, good, "poor", 0)]
    rows += [(10 + k, bad if k < 45 else good, "poor", 0) for k in range(50)] + [(100 + k, good, "fine", 0) for k in range(50)]
    found = {r["doc_id"]: r for r in quality.quality_report(spark.createDataFrame(rows, KIND)).collect()}
    assert (found[0]["kept"], found[1]["kept"], found[2]["kept"]) == (False, True, True)
    assert found[0]["host_failed"] and not found[1]["host_failed"] and found[0]["n_symbols"] == 40


def test_articles_without_page_furniture(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><div class='text'><h1>A &amp; b</h1><p>One <b>two\n three<br>"
            "<p>Four {}</p><form>Send</form></div><div id=comments><p>Reader</p></div><script>x('</p>')</script><footer>End</footer></body></html>")
    rows = [(k, f"http://h.example/{k}", page.format(k), None) for k in range(3)] + [(3, None, None, None), (4, "x", "", None), (5, "http://h.example/5", "<p>Only", None)]
    found = {r["page_id"]: r for r in extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert found[1]["text"] == "A & b\nOne two three\nFour 1" and found[1]["n_chars"] == 26
    assert [found[k]["text"] for k in (3, 4, 5)] == ["", "", "Only"]


def test_articles_survive_names_that_mention_asides():
    page = ("<body class='has-sidebar'><div class='no-sidebar'><h2 id='related-work'>Related</h2><section id='social-history'><p>Past</p></section>"
            "<figure><figcaption>Caption</figcaption></figure><div class='ad-2'>Buy</div><ul class='comment-list'><li>Reader</li></ul></div></body>")
    assert extraction.article_text(page, "") == "Related\nPast\nCaption"
    form = "<form id=page><nav>Menu</nav><article><p>Text</p></article></form>"
    assert extraction.article_text(form, extraction.article_path(extraction.page_expression(form))) == "Text"
    teaser = "<article>Text</article><aside><article>Other</article></aside>"
    assert extraction.article_text(teaser, "article") == "Text"


def test_articles_without_asides_of_any_name():
    page = "<article class='post has-comments'><p>Text</p><{} class='{}'><p>Beside</p></{}></article>"
    for name in ("sidebar-left", "main-nav", "google-ads", "reader-comments", "post-comments", "comment-body"):
        assert extraction.article_text(page.format("div", name, "div"), "article") == "Text", name
    for name in ("no-sidebar", "content-sidebar", "related-work", "has-ads", "gradient", "nomenclature"):
        assert extraction.article_text(page.format("div", name, "div"), "article") == "Text\nBeside", name
    assert extraction.article_text(page.format("article", "comment", "article"), "article") == "Text"


def test_toxicity_reads_words_of_any_length():
    texts = [made_up(k, 80).replace(" ", "").encode() for k in range(300)]
    texts = [t[:100 + k] + b"zubad" + t[100 + k:] if k % 3 == 0 else t for k, t in enumerate(texts)]
    labels = [int(k % 3 == 0) for k in range(300)]
    model = toxicity.train(texts[:200], labels[:200])
    words, network = toxicity.Words(model["words"], model["grams"]), toxicity.Network()
    network.weights = model["weights"]
    found = toxicity.highest(words, network, texts[200:])[0] >= model["threshold"]
    assert np.mean(found == np.array(labels[200:], bool)) > 0.9


def test_toxicity_learns_words_and_gradients_are_right(spark):
    rows = [(k, made_up(k, 80) + (" mubad" if k % 3 == 0 else "") + " " + made_up(k + 1000, 40), k % 3 == 0) for k in range(300)] + [(300, None, None), (301, "", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(y)) for k, _, y in rows if y is not None], "doc_id long, toxic int")
    found = toxicity.score_texts(docs, labels).where("held_out and doc_id < 300").collect()
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 == 0) for r in found]) > 0.9
    assert toxicity.score_texts(docs, labels.limit(0)).where("score <> 0").count() == 0
    rng, network = np.random.default_rng(0), toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, real = rng.normal(size=(3, toxicity.WINDOW, toxicity.INPUTS)), np.ones((3, toxicity.WINDOW), bool)
    odds, kept = network.forward(x, real, keep=True)
    slopes = network.gradients(np.ones(3), kept)
    for name, value in network.weights.items():
        value.flat[0] += 1e-3
        up = network.forward(x, real)[0].sum()
        value.flat[0] -= 1e-3
        assert (up - odds.sum()) / 1e-3 == pytest.approx(slopes[name].flat[0], rel=0.1, abs=0.02)
