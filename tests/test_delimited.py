"""Records with everything that a quoted field may hold, and damaged ones, all made up for the test."""

from tessera.sources.delimited import import_delimited

GOOD = '1,"two\nlines, and ""quotes""", 3 ,NA\r\n'
TEXT = GOOD + '2,back\\slash,-1e3,x\r\n3,too,short\r\n4,"NA",,"  kept  "\r\nfive,a,1,b\r\n6,a,1,b,c\r\n7,"a\r\nb",0.1,é\r\n'


def test_quoted_fields_missing_values_and_damaged_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(TEXT, newline="", encoding="utf-8")
    (tmp_path / "b.csv").write_text("8,last,2,z", encoding="utf-8")
    got = import_delimited(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], "id long, name string, v double, note string", line_end="\r\n", out_dir=str(tmp_path / "out"))
    assert sorted(map(tuple, got.rows.collect())) == [
        (1, 'two\nlines, and "quotes"', 3.0, None), (2, "back\\slash", -1000.0, "x"), (4, None, None, "  kept  "), (7, "a\r\nb", 0.1, "é"), (8, "last", 2.0, "z")]
    assert sorted((r.source_file, r.record.strip(), r.reason) for r in got.rejects.collect()) == [
        ("a.csv", "3,too,short", "number of fields"), ("a.csv", "6,a,1,b,c", "number of fields"), ("a.csv", "five,a,1,b", "type of id")]
    assert got.rows.select("v").where("id < 3").count() == 2
