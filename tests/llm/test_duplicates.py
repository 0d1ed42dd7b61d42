"""Exact copies, near duplicates and usual lines against brute force."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from lodestar.llm import exact_dedup, jaccard_join, line_dedup
from lodestar.llm.components import connected_components


def test_copies_match_brute_force(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for row in rows:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append(row.doc_id)
    found = exact_dedup.find_copies(odd_docs).collect()
    assert len(found) == len(rows)
    for digest, ids in groups.items():
        own = [r for r in found if r.text_sha256 == digest]
        least = min((i for i in ids if i is not None), default=None)
        assert sorted(str(r.doc_id) for r in own) == sorted(map(str, ids))
        assert {(r.keep_id, r.group_size) for r in own} == {(least, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [least]
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)


def test_directory_splits_only_full_buckets(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("key")).unionByName(spark.range(1, 3).select(F.col("id").alias("key")))
    slots = exact_dedup.build_directory(keys, 300)
    sizes = keys.join(slots, F.shiftrightunsigned("key", 48) == F.col("slot")).groupBy("depth", "prefix").count().collect()
    assert sum(r["count"] for r in sizes) == 2002 and all(r["count"] <= 300 for r in sizes)
    # Halving the number of buckets anywhere would overfill one.
    parents = defaultdict(int)
    for r in sizes:
        parents[r.depth - 1, r.prefix >> 1] += r["count"]
    assert all(count > 300 for count in parents.values())


def brute_force_classes(texts: list[str | None]) -> list[tuple[int, int]]:
    """(least member of the class, number of links) of each text."""
    sets = []
    for text in texts:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
                links[j].add(i)
    out = []
    for i in range(len(sets)):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((min(seen), len(links[i])))
    return out


def test_near_duplicates_match_brute_force(spark, words):
    random_, texts = random.Random(5), [None, "", "one two", "One  two!", "one"]
    passage = words(60, 0)
    for group in range(60):
        text = words(random_.randint(5, 150), group + 1) + passage * (group % 2)
        for _ in range(random_.randint(1, 5)):
            copy = list(text)
            for _ in range(random_.randint(0, max(len(copy) // 60, 1))):
                copy[random_.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.class_id, r.links) for r in jaccard_join.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_classes(texts)


def test_large_buckets_are_split_and_compared_in_blocks(spark, words, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    base = words(100, 1)
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 100, 2)]
    texts += [" ".join(base[:40] + words(80, 50 + i)) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.class_id, r.links) for r in jaccard_join.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_classes(texts)


def test_near_copies_are_not_split_again_and_again(spark, words, monkeypatch):
    """A set of near copies meets the others in its first buckets, about ten, however many copies there are."""
    monkeypatch.setattr(jaccard_join, "BUCKET", 8)
    split, found = jaccard_join._final_buckets, []
    monkeypatch.setattr(jaccard_join, "_final_buckets", lambda *given: found.append(split(*given)) or found[-1])
    base = words(400, 9)
    for size in (50, 200):
        texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(size)]
        docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id bigint, text string").repartition(8)
        rows = jaccard_join.near_duplicate_classes(docs).collect()
        assert {(r.class_id, r.links) for r in rows} == {(0, 2 * size - 1)}
        assert found.pop().count() <= 13 * size


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    assert jaccard_join.near_duplicate_classes(odd_docs).count() == odd_docs.count()
    kept = jaccard_join.drop_near_duplicates(odd_docs)
    # Repeated rows are one document; null, empty and blank texts are copies of each other.
    assert kept.columns == odd_docs.columns and kept.count() == 7
    assert jaccard_join.near_duplicate_classes(odd_docs.limit(0)).count() == 0
    assert exact_dedup.find_copies(odd_docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame(chain + star, "u bigint, v bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_usual_lines_go_and_others_stay(spark):
    # Made-up pages: a menu on every page of one site, nothing in common on the other.
    rows = [(i, f"https://a.example/{i}", f"<ul><li>Menu</li></ul><p>Own text {i}</p><script>x</script>") for i in range(30)]
    rows += [(100 + i, f"http://B.example:80/{i}", f"<p>Menu</p><p>Text {i}") for i in range(4)]
    rows += [(200, None, "<p>Menu</p>"), (201, "https://a.example/x", None), (202, "no address", "")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id int, url string, html string, lines_kept string")
    found = {r.page_id: r for r in line_dedup.drop_boilerplate(pages, ratio=0.5).collect()}
    assert len(found) == len(rows)
    assert found[3].clean_text == "Own text 3" and found[3].lines_dropped == 1
    assert found[101].clean_text == "Menu\nText 1" and found[200].clean_text == "Menu"
    assert found[201].clean_text is None and found[202].clean_text == ""
    assert line_dedup.drop_boilerplate(pages.limit(0)).count() == 0


def test_copies_of_an_article_keep_their_text(spark):
    """Made-up site of 60 pages, twelve of which hold the same article, against plain counting."""
    rows = [(i, f"https://a.example/{i}", f"<p>Menu</p><p>{'Article' if i < 12 else f'Own {i}'}</p><p>{'Tail' if i % 12 < 2 else 'x' * i}</p>") for i in range(60)]
    rows += [(100 + i, f"https://a.example/c{i}", "<p>Menu</p><p>Copied article</p>") for i in range(12)]
    found = {r.page_id: r.clean_text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    lines = {key: re.findall("<p>(.*?)</p>", html) for key, _, html in rows}
    pages = {frozenset(own) for own in lines.values()}
    usual = {line for page in pages for line in page if sum(line in p for p in pages) > max(0.05 * len(pages), 4)}
    assert found == {key: "\n".join(line for line in own if line not in usual) for key, own in lines.items()}
    assert found[105] == "Copied article" and "Menu" in usual


def test_pipeline_keeps_clean_documents(spark, odd_docs, data_root):
    import corpus_pipeline

    docs, tables = odd_docs, f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == odd_docs.columns, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    lost = documents.join(packed, "doc_id", "left_anti").select("doc_id")
    copies = jaccard_join.near_duplicate_classes(documents).where("class_id <> doc_id").select("doc_id")
    without_letters = documents.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")).select("doc_id")
    assert lost.subtract(copies).subtract(without_letters).count() <= 0.01 * documents.count()
