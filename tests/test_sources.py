import glob
import gzip
import os

from runnel.plans import web
from runnel.sources.edge_lists import (
    integer_pairs,
    parse_edge_lines,
    parse_edge_lines_strict,
    read_citation_csv,
    read_edge_text,
)


def test_gzip_edge_text_in_file_order(spark, tmp_path):
    # Made-up edge-list file, compressed.
    path = tmp_path / "edges.txt.gz"
    with gzip.open(path, "wt") as f:
        f.write("# header\n1 2\n  3 4\n5\t6\tw\n7 8\n")
    lines = read_edge_text(spark, str(path))
    ordered = lines.orderBy("source_file", "block_start", "line_no")
    assert [r.line for r in ordered.collect()] == ["# header", "1 2", "  3 4", "5\t6\tw", "7 8"]
    assert [(r.src, r.dst) for r in parse_edge_lines(lines).orderBy("line_no").collect()] == [(1, 2), (5, 6), (7, 8)]
    assert [(r.citing, r.cited) for r in parse_edge_lines_strict(lines).orderBy("line_no").collect()] == [
        ("1", "2"), ("3", "4"), ("7", "8")]


def test_headed_citation_csv(spark, tmp_path):
    # Made-up citation CSV with padded, signed and invalid cells.
    path = tmp_path / "citations.csv"
    path.write_text("citing,cited\n 12 ,+7\n12.0,3\n4,n/a\n,5\n9,99999999999999999999\n10,11\n")
    pairs = [tuple(r) for r in integer_pairs(read_citation_csv(spark, str(path))).collect()]
    assert pairs == [(12, 7), (10, 11)]


def test_indegree_job_writes_headed_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    top = web.web_indegree_job(spark, sf001, out_dir=out)
    assert top.count() == 50
    for name, header in (("in_degree_distribution", "in_degree,num_nodes"), ("top50_destinations", "dst,in_degree,rank")):
        files = glob.glob(os.path.join(out, name, "part-*.csv"))
        assert len(files) == 1
        with open(files[0]) as f:
            assert f.readline().strip() == header
    web.web_indegree_job(spark, sf001, out_dir=out)
    assert len(glob.glob(os.path.join(out, "top50_destinations", "part-*.csv"))) == 1
