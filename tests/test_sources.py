"""Readers and writers: exact round trips and the tolerant-reader rules."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import sensors, wiki
from tessera.sources.files import read_adjacency, read_tolerant, read_zone_matrices
from tessera.sources.tables import read_readings

ABC = T.StructType([T.StructField(c, T.LongType()) for c in "abc"])


def test_tolerant_reader_drops_long_lines_and_pads_short(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b,c\n1,2,3\n4,5\n6,7,8,9\n")
    rows = [tuple(r) for r in read_tolerant(spark, str(path), ABC).collect()]
    assert sorted(rows, key=str) == [(1, 2, 3), (4, 5, None)]


def test_zone_matrices_round_trip(spark, tmp_path):
    root = tmp_path / "zones"
    z = root / "zone_id=5"
    z.mkdir(parents=True)
    (z / "flow.tsv").write_text("10\t\t30\n11\t21\t31\n")
    (z / "speed.tsv").write_text("50\t51\t52\n53\t54\t\n")
    (z / "occupancy.tsv").write_text("1\t2\t3\n4\t5\t6\n")
    (z / "prob.tsv").write_text("0.5\t0.25\t\n1\t1\t1\n")
    (z / "timestamp.tsv").write_text("2010-01-01T00:00:00\n2010-01-01T00:05:00\n")
    rows = {(r.seq, r.lane): r for r in read_zone_matrices(spark, str(root)).collect()}
    assert len(rows) == 6
    assert rows[(0, 1)].flow is None and rows[(0, 1)].prob == 0.25
    assert rows[(1, 2)].speed is None and rows[(1, 2)].flow == 31.0
    assert rows[(1, 0)].ts == "2010-01-01T00:05:00" and rows[(1, 0)].zone_id == 5


def test_repaired_matrix_lines_keep_blanks(spark, sf01):
    repaired = sensors.repair(read_readings(spark, sf01))
    lines = sensors.zone_matrix_lines(repaired, sensors.zone_lanes(repaired))
    per_zone = {r.zone_id: r.n for r in sensors.zone_lanes(repaired).groupBy("zone_id").agg(F.max("n_lanes").alias("n")).collect()}
    for r in lines.limit(200).collect():
        assert len(r.value.split("\t")) == per_zone[r.zone_id]
    missing = sensors.missing_cells(spark, sf01).count()
    blanks = lines.select(F.explode(F.split("value", "\t", -1)).alias("v")).where(F.col("v") == "").count()
    assert blanks >= missing


def test_adjacency_blank_targets_count_toward_out_degree(spark, tmp_path):
    path = tmp_path / "adj.txt"
    # Blank targets, as some adjacency writers emit them (one per page, one more for a page
    # linking to itself or to nothing), still count toward out-degree.
    path.write_text("A\tB\tC_c\t \t \nB\tC_c\t \nC_c\tA\t \nD\t \t \n")
    nodes, edges = read_adjacency(spark, str(path))
    history, _ = wiki.pagerank_ranks(nodes, edges, steps=8)
    ranks = {r.title: round(r.rank, 7) for r in history[8].collect()}
    assert ranks == {"A": 0.0693376, "B": 0.0523085, "C_c": 0.0745961, "D": 0.0375}
