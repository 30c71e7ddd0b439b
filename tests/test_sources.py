"""Sources and sinks: CSV round trips, workbook decoding, processed tables and the warehouse target.
All values are made up for the tests."""

import io
import zipfile

from pyspark.sql import functions as F

from vitrine.functions.dates import with_order_timestamp
from vitrine.sources import processed as PW
from vitrine.sources import staging as ST
from vitrine.sources.warehouse import WarehouseTarget, replace_tables
from vitrine.sources.xlsx import decode_workbook, read_workbooks

ODD_TEXT = ["", " ", " x ", 'q"uote', "l1\nl2", "c,d", " nb", '[{"a":"b, c"}]', "ção", "00123", None]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    rows = [(i, v, v) for i, v in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    ST.write_csv(df, str(tmp_path / "t"))
    back = ST.read_csv(spark, str(tmp_path / "t")).select(F.col("k").cast("int"), "a", "b")
    assert sorted(back.collect()) == sorted(df.collect())
    # overwriting replaces the previous copy
    ST.write_csv(df.limit(2), str(tmp_path / "t"))
    assert ST.read_csv(spark, str(tmp_path / "t")).count() == 2


def test_csv_selects_by_header_name(spark, tmp_path):
    df = spark.createDataFrame([("1", "x")], "b string, a string")
    ST.write_csv(df, str(tmp_path / "t"))
    from pyspark.sql.types import StringType, StructField, StructType
    got = ST.read_csv(spark, str(tmp_path / "t"), StructType([StructField("a", StringType())])).first()
    assert got.a == "x"


def _workbook(sheet_rows, shared=None, sheet_path="worksheets/sheet1.xml", styles=None, settings=""):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                    f'2006/relationships">{settings}<sheets><sheet name="A" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId7" Type="x" Target="{sheet_path}"/></Relationships>')
        if shared is not None:
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(shared) + "</sst>")
        if styles is not None:
            zf.writestr("xl/styles.xml", f"<styleSheet {ns}>{styles}</styleSheet>")
        zf.writestr(f"xl/{sheet_path}", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_decoding_by_header_name():
    shared = ["<si><t>b</t></si>", "<si><t>a</t></si>", "<si><r><t>ric</t></r><r><t>h</t></r></si>"]
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
            '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2" t="inlineStr"><is><t> x </t></is></c></row>'
            '<row r="4"><c r="C4"><v>12.5</v></c></row>')
    chunks = list(decode_workbook("w.xlsx", _workbook(rows, shared, "worksheets/other.xml"), ["a", "b", "missing"]))
    got = [list(r) for r in chunks[0].itertuples(index=False)]
    assert got == [[" x ", "rich", None, "w.xlsx", 2], ["12.5", None, None, "w.xlsx", 4]]


def test_date_cells_become_iso_text_that_orders_load(spark):
    styles = ('<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/><numFmt numFmtId="165" formatCode="0.0&quot; days&quot;"/>'
              '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>')
    values = [("1", "45306"), ("2", "45306.4375"), ("3", "45306"), ("0", "45306"), ("1", "1e300")]
    rows = '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c></row>' + "".join(
        f'<row r="{i}"><c r="A{i}" s="{s}"><v>{v}</v></c></row>' for i, (s, v) in enumerate(values, 2))
    found = next(decode_workbook("w.xlsx", _workbook(rows, styles=styles), ["a"]))["a"].tolist()
    assert found == ["2024-01-15 00:00:00", "2024-01-15 10:30:00", "45306", "45306", "1e300"]
    later = next(decode_workbook("w.xlsx", _workbook(rows, styles=styles, settings='<workbookPr date1904="1"/>'), ["a"]))
    assert later["a"][0] == "2028-01-16 00:00:00"
    parsed = with_order_timestamp(spark.createDataFrame([(found[1],)], "a string"), "a", "created_at")
    assert parsed.select(F.col("created_at").cast("string")).first()[0] == "2024-01-15 10:30:00"


def test_number_cells_give_the_digits_that_the_sheet_shows():
    values = {"182.69999999999999": "182.7", "0.10000000000000001": "0.1", "1.8270000000000001E2": "182.7", "12.5": "12.5", "1e300": "1e300",
              "12345678901234567": "12345678901234567", "-3.0000000000000001E-2": "-0.03"}
    rows = '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c></row>' + "".join(
        f'<row r="{i}"><c r="A{i}"><v>{v}</v></c></row>' for i, v in enumerate(values, 2))
    assert next(decode_workbook("w.xlsx", _workbook(rows), ["a"]))["a"].tolist() == list(values.values())


def test_read_workbooks_folder(spark, tmp_path):
    rows = '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c></row>' + "".join(
        f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>v{i}</t></is></c></row>' for i in range(2, 7))
    for name in ("one.xlsx", "two.xlsx"):
        (tmp_path / name).write_bytes(_workbook(rows))
    df = read_workbooks(spark, str(tmp_path), ["a"])
    assert df.count() == 10
    assert {(r.src_file, r.src_row, r.a) for r in df.where("src_row = 3").collect()} == {
        ("one.xlsx", 3, "v3"), ("two.xlsx", 3, "v3")}


def test_processed_fact_round_trip(spark, tmp_path):
    import datetime as dt
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 5)), (2, None), (3, dt.datetime(2024, 2, 1))],
                               "order_id long, created_at timestamp")
    PW.write_fact(df, str(tmp_path / "fact"))
    months = sorted(p.name for p in (tmp_path / "fact").iterdir() if p.name.startswith("sale_month"))
    assert months == ["sale_month=2024-01", "sale_month=2024-02", "sale_month=__HIVE_DEFAULT_PARTITION__"]
    back = PW.read_fact(spark, str(tmp_path / "fact"))
    assert PW.count_differences(df, back) == 0
    assert PW.count_differences(df, back.where("order_id < 3")) == 1


def test_warehouse_replace(spark, tmp_path):
    target = WarehouseTarget(format="parquet", root=str(tmp_path))
    first = spark.createDataFrame([(1,), (2,)], "x long")
    replace_tables({"dim_customer": first, "fact_sales": first}, target)
    replace_tables({"dim_customer": first.limit(1)}, target)
    assert target.read(spark, "dim_customer").count() == 1
    assert target.read(spark, "fact_sales").count() == 2


def test_create_star_schema(spark, tmp_path):
    from vitrine.schema import DIM_CUSTOMER_SCHEMA
    from vitrine.sources.warehouse import create_star_schema
    target = WarehouseTarget(format="parquet", root=str(tmp_path))
    create_star_schema(spark, target)
    cust = target.read(spark, "dim_customer")
    assert cust.count() == 0 and [f.dataType for f in cust.schema] == [f.dataType for f in DIM_CUSTOMER_SCHEMA]
    assert target.read(spark, "fact_sales").columns[0] == "sale_id"


def test_copies_are_compared_by_keys_and_hashes(spark):
    columns = "src_file string, src_row int, a string, b string"
    source = spark.createDataFrame([("f", 1, "x", None), ("f", 2, "x", ""), ("f", 2, "x", ""), ("f", 3, None, "x"), ("f", 4, "x", "y")], columns)
    copy = spark.createDataFrame([("f", 1, "x", None), ("f", 2, "x", None), ("f", 3, "x", None)], columns)
    assert sorted(tuple(r) for r in ST.mismatched_rows(source, copy, ["src_file", "src_row"]).collect()) == [("f", 2), ("f", 3), ("f", 4)]


def test_shared_strings_are_held_compactly():
    import tracemalloc
    book = _workbook('<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="s"><v>99999</v></c></row>',
                     [f"<si><t>{i}</t></si>" for i in range(100_000)])
    tracemalloc.start()
    found = next(decode_workbook("w.xlsx", book, ["0"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["0"].tolist() == ["99999"]
    assert peak < 6_000_000  # a list of texts and the emptied elements take 15 MB


def test_cells_are_read_with_few_calls():
    import cProfile
    import pstats
    cells = '<c r="A{0}" t="s"><v>0</v></c><c r="B{0}" t="inlineStr"><is><t>x</t></is></c><c r="C{0}"><v>182.69999999999999</v></c>'
    book = _workbook("".join(f'<row r="{i}">{cells.format(i)}</row>' for i in range(1, 2001)), ["<si><t>a</t></si>"])
    with cProfile.Profile() as profile:
        rows = sum(len(chunk) for chunk in decode_workbook("w.xlsx", book, ["a", "x", "182.7"]))
    assert rows == 1999
    assert pstats.Stats(profile).total_calls < 15 * 3 * rows  # with Python calls for each XML element there are over 40 a cell


def test_rows_are_whole_where_the_sheet_is_cut_for_parsing():
    text = "é&amp;" * 3000  # some rows are larger than what is parsed at a time
    rows = '<row r="1"><c r="A1" t="inlineStr"><is><t>a</t></is></c></row>' + "".join(
        f'<row><c><v>{i}</v></c><c t="inlineStr"><is><r><t>{text * (i % 7)}</t></r><r><t>{i}</t></r></is></c></row>\n' for i in range(40))
    book = _workbook(rows.replace("<t>a</t></is></c>", '<t>a</t></is></c><c r="B1" t="inlineStr"><is><t>b</t></is></c>'))
    found = next(decode_workbook("w.xlsx", book, ["a", "b"]))
    assert found["a"].tolist() == [str(i) for i in range(40)] and found["src_row"].tolist() == list(range(2, 42))
    assert found["b"].tolist() == ["é&" * 3000 * (i % 7) + str(i) for i in range(40)]
