"""The command-line jobs, from folders of plain-text files to text results."""

import datetime as dt
import os

import pytest

from quarry import cli


def write_files(root, files):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def read_output(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


# The stop-word boundary case: 'the' and 'solo' reach 20 occurrences.
CORPUS = {
    "docs/a.txt": ["the " * 10 + "near " * 18, "The"],
    "docs/b.txt": ["the " * 10, "near"],
    "more/c d.txt": ["solo " * 20 + "The"],
}


def test_word_count_and_index(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write_files(src, CORPUS)
    cli.main(["word_count", "--input", src, "--output", f"{scratch_dir}/wc"], spark)
    assert read_output(spark, f"{scratch_dir}/wc") == ["The\t2", "near\t19", "solo\t20", "the\t20"]
    cli.main(["inverted_index", "--input", src, "--output", f"{scratch_dir}/ii", "--temp", f"{scratch_dir}/t"], spark)
    assert sorted(read_output(spark, f"{scratch_dir}/ii")) == ["The\ta.txt, c d.txt", "near\ta.txt, b.txt"]
    stop = sorted(" ".join(read_output(spark, f"{scratch_dir}/t/stop_words")).split())
    assert stop == ["solo", "the"]
    cli.main([
        "inverted_index_given_stop_list", "--input", src, "--output", f"{scratch_dir}/ig",
        "--stop", f"{scratch_dir}/t/stop_words",
    ], spark)
    assert sorted(read_output(spark, f"{scratch_dir}/ig")) == ["The\ta.txt, c d.txt", "near\ta.txt, b.txt"]


DUMP = [
    "&lttitle&gtA&lt/title&gt [[B]] [[C]]",
    "&lttitle&gtB&lt/title&gt [[C]] [[A]] [[A]] [[Missing]]",
    "&lttitle&gtC&lt/title&gt [[A]] [[C]] [[D]] [[B|label]]",
    "&lttitle&gtD&lt/title&gt no links",
    "&lttitle&gtE&lt/title&gt [[A]]",
    "not a page",
]


def test_pagerank_resumes_and_sorts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    write_files(src, {"wiki_000000.txt": DUMP})
    temp = f"{scratch_dir}/t"
    cli.main(["pagerank", "--input", src, "--output", f"{scratch_dir}/r2", "--temp", temp, "--iterations", "2"], spark)
    cli.main(["pagerank", "--input", src, "--output", f"{scratch_dir}/r5", "--temp", temp], spark)
    lines = read_output(spark, f"{scratch_dir}/r5")
    assert [x.split("\t")[0] for x in lines] == ["C", "A", "B", "E"]
    assert float(lines[0].split("\t")[1]) == pytest.approx(0.717341454, abs=1e-8)
    assert spark.read.parquet(f"{temp}/rejected").count() == 1
    cli.main(["sort_saved_ranks", "--input", f"{temp}/ranks", "--output", f"{scratch_dir}/sorted"], spark)
    assert read_output(spark, f"{scratch_dir}/sorted") == lines


def test_saved_state_is_not_used_for_other_input(spark, scratch_dir):
    first, second = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "in2")
    write_files(first, {"wiki_000000.txt": DUMP})
    write_files(second, {"wiki_000000.txt": DUMP[:2]})
    temp = ["--temp", f"{scratch_dir}/t"]
    cli.main(["pagerank", "--input", first, "--output", f"{scratch_dir}/a", *temp], spark)
    for job in ("pagerank", "cluster_items"):
        with pytest.raises(ValueError, match="other input"):
            cli.main([job, "--input", second, "--output", f"{scratch_dir}/b", *temp], spark)


def test_cluster_items_from_rating_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    vectors = {
        1: ({u: 5 for u in range(1, 9)}), 2: ({u: 1 for u in range(1, 9)}),
        3: ({u: 2 for u in range(2, 11)}), 4: ({u: 3 for u in range(2, 11)}),
        5: ({u: 4 for u in range(20, 28)}), 6: ({**{u: 5 for u in range(20, 28)}, 1: 1, 2: 1}),
        7: ({8: 3, 30: 3}), 8: ({40: 2}), 9: ({u: 4 for u in range(1, 9)}),
    }
    files = {
        f"mv_{i:07d}.txt": [f"{i}:"] + [f"{u},{r},2005-01-01" for u, r in v.items()]
        for i, v in vectors.items()
    }
    write_files(src, files)
    cli.main(["cluster_items", "--input", src, "--output", f"{scratch_dir}/out", "--temp", f"{scratch_dir}/t"], spark)
    got = sorted(read_output(spark, f"{scratch_dir}/out"))
    assert got == [
        "0000001\t0000001, 0000008, 0000009",
        "0000003\t0000002, 0000003, 0000004",
        "0000005\t0000005, 0000006",
        "0000007\t0000007",
    ]
    # The same clusters come from the tables that earlier runs saved.
    cli.main(["ratings_clean", "--input", src, "--output", f"{scratch_dir}/clean"], spark)
    cli.main(["canopy_clustering", "--input", src, "--output", f"{scratch_dir}/lists", "--temp", f"{scratch_dir}/c"], spark)
    for saved in ("clean", "c/vectors"):
        output = f"{scratch_dir}/from-{saved[0]}{len(saved)}"
        cli.main(["cluster_saved_ratings", "--input", f"{scratch_dir}/{saved}", "--output", output], spark)
        assert sorted(read_output(spark, output)) == got


def test_file_readers_and_strict_mode(spark, scratch_dir):
    from quarry.operators import graph, ratings
    from quarry.sources import files

    write_files(f"{scratch_dir}/corpus", CORPUS)
    tokens = files.read_tokens(spark, f"{scratch_dir}/corpus")
    assert tokens.where("doc_id = 'c d.txt' AND term = 'solo'").count() == 20
    write_files(f"{scratch_dir}/wiki", {"wiki_000000.txt": DUMP})
    pages = {r.title: r.links for r in files.read_wiki(spark, f"{scratch_dir}/wiki").collect()}
    assert pages["B"] == ["C", "A", "A", "Missing"] and pages["D"] == []
    lines = files.read_named_lines(spark, f"{scratch_dir}/wiki")
    with pytest.raises(ValueError):
        graph.wiki_pages(lines, strict=True)
    write_files(f"{scratch_dir}/ratings", {"mv_0000007.txt": ["7:", "1,5,2005-01-01", "2,?,2005-01-01"]})
    got = [tuple(r) for r in files.read_ratings(spark, f"{scratch_dir}/ratings").collect()]
    assert got == [("0000007", "1", 5.0)]
    with pytest.raises(ValueError):
        ratings.parse_ratings(files.read_named_lines(spark, f"{scratch_dir}/ratings"), strict=True)


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    from quarry.operators import ratings

    # Made-up rating files: a later line replaces a rating, and one line repeats.
    write_files(f"{scratch_dir}/a", {"mv_0000001.txt": ["1:", "7,3,2005-01-01", "8,4,2005-01-02"]})
    write_files(f"{scratch_dir}/b", {"mv_0000002.txt": ["2:", "7,5,2006-01-01", "7,1,2006-02-01", "bad"]})
    table = f"{scratch_dir}/table"
    for src in ("b", "a", "b"):
        cli.main(["current_ratings_upsert", "--input", f"{scratch_dir}/{src}", "--output", table], spark)
    got = sorted(map(tuple, ratings.CurrentRatingsTable(spark, table).current().collect()))
    assert got == [
        ("0000001", "7", 3.0, dt.date(2005, 1, 1), 1),
        ("0000001", "8", 4.0, dt.date(2005, 1, 2), 1),
        ("0000002", "7", 1.0, dt.date(2006, 2, 1), 2),
    ]


def test_table_jobs(spark, scratch_dir):
    write_files(f"{scratch_dir}/wiki", {"wiki_000000.txt": DUMP})
    cli.main(["wiki_pages", "--input", f"{scratch_dir}/wiki", "--output", f"{scratch_dir}/pages", "--temp", f"{scratch_dir}/t1"], spark)
    assert spark.read.parquet(f"{scratch_dir}/pages").count() == 5
    assert spark.read.parquet(f"{scratch_dir}/t1/rejected").count() == 1
    write_files(f"{scratch_dir}/r", {"mv_0000002.txt": ["2:", "7,5,2006-01-01", "7,1,2006-02-01", "bad"]})
    cli.main(["rating_parse", "--input", f"{scratch_dir}/r", "--output", f"{scratch_dir}/parsed", "--temp", f"{scratch_dir}/t2"], spark)
    assert spark.read.parquet(f"{scratch_dir}/parsed").count() == 2
    assert {r.reason for r in spark.read.parquet(f"{scratch_dir}/t2/rejected").collect()} == {"header", "field_count"}
    cli.main(["ratings_clean", "--input", f"{scratch_dir}/r", "--output", f"{scratch_dir}/clean"], spark)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/clean").collect()] == [("0000002", "7", 5.0, 2)]


def test_line_numbers_of_raw_files(spark, scratch_dir):
    from quarry.sources import files

    lines = [f"line {i}" for i in range(1, 501)]
    write_files(f"{scratch_dir}/n", {"a b+c%.txt": lines, "sub/z.txt": ["only"]})
    # Small splits, so the big file is read in several blocks.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = files.read_lines(spark, f"{scratch_dir}/n")
        got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.text) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted([("a b+c%.txt", i, t) for i, t in enumerate(lines, 1)] + [("z.txt", 1, "only")])
    assert got == want


def test_search_index_and_related_documents(spark, scratch_dir):
    src, corpus, stop = (os.path.join(scratch_dir, name) for name in ("dump", "corpus", "stop"))
    write_files(src, {"wiki_000000.txt": DUMP})
    write_files(corpus, CORPUS)
    write_files(stop, {"stop.txt": ["no A"]})
    args = ["--input", src, "--output", f"{scratch_dir}/index", "--temp", f"{scratch_dir}/t", "--stop", stop]
    cli.main(["wiki_search_index", *args], spark)
    rows = spark.read.parquet(f"{scratch_dir}/index").where("term in ('C', 'A', 'links')").collect()
    assert {(r.term, r.id, r.n) for r in rows} == {("C", "A", 1), ("C", "B", 1), ("C", "C", 2), ("links", "D", 1)}
    assert {r.id for r in rows if r["rank"] is None} == {"D"}
    cli.main(["related_documents", "--input", corpus, "--output", f"{scratch_dir}/related", "--k", "1"], spark)
    related = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/related").collect()))
    assert related == [("a.txt", 1, "b.txt", 1), ("b.txt", 1, "a.txt", 1), ("c d.txt", 1, "a.txt", 1)]


def test_recommendations_and_new_movies(spark, scratch_dir):
    old, new = f"{scratch_dir}/old", f"{scratch_dir}/new"
    rate = lambda users, stars: [f"{u},{stars},2005-01-01" for u in users]
    write_files(old, {"mv_0000001.txt": rate(range(9), 4), "mv_0000002.txt": rate(range(1, 10), 5)})
    write_files(new, {"mv_0000003.txt": rate(range(3), 4), "mv_0000004.txt": rate([77], 1)})
    cli.main(["movie_recommendations", "--input", old, "--output", f"{scratch_dir}/best"], spark)
    best = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/best").collect()))
    assert best == [("0", 1, "0000002", 4.0), ("9", 1, "0000001", 5.0)]
    cli.main(["save_cluster_model", "--input", old, "--output", f"{scratch_dir}/model"], spark)
    cli.main(["place_new_movies", "--input", new, "--output", f"{scratch_dir}/placed", "--model", f"{scratch_dir}/model"], spark)
    placed = {r.item_id: (r.cluster_id, r.distance) for r in spark.read.parquet(f"{scratch_dir}/placed").collect()}
    assert placed["0000004"] == ("0000001", None) and placed["0000003"][1] is not None


def test_searches_regions_and_suggestions(spark, scratch_dir):
    src, corpus, asked = (os.path.join(scratch_dir, name) for name in ("dump", "corpus", "asked"))
    page = "&lttitle&gt{}&lt/title&gt{}".format
    write_files(src, {"wiki_000000.txt": [page("A", "[[B]] and C"), page("B", "[[A]]"), page("C", "[[A]]")]})
    write_files(corpus, {"x.txt": ["red door"], "y.txt": ["blue door"]})
    write_files(asked, {"searches.txt": ["Blue", "Blue", "green"]})
    cli.main(["wiki_graph_regions", "--input", src, "--output", f"{scratch_dir}/regions"], spark)
    regions = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/regions").collect()))
    assert regions == [("A", "A", 2, "core"), ("B", "A", 2, "core"), ("C", "C", 1, "in")]
    cli.main(["wiki_link_suggestions", "--input", src, "--output", f"{scratch_dir}/links"], spark)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/links").collect()] == [("A", "C", 1)]
    cli.main(["search_documents", "--input", corpus, "--searches", asked, "--output", f"{scratch_dir}/found"], spark)
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{scratch_dir}/found").collect()] == [("Blue", 1, "y.txt")]


def test_forecast_reports_its_errors(spark, scratch_dir, capsys):
    src = f"{scratch_dir}/ratings"
    write_files(src, {"mv_0000001.txt": ["1,4,2005-01-01", "2,2,2005-01-01", "3,3,2006-01-01"]})
    args = ["rating_forecast", "--input", src, "--output", f"{scratch_dir}/forecast", "--cutoff", "2006-01-01"]
    cli.main(args, spark)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/forecast").collect()] == [("0000001", "3", 3.0, 3.0)]
    assert "error: 0.0000, of the movies' means: 0.0000" in capsys.readouterr().out
