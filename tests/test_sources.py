"""House list CSV as delivered, and the Parquet readers' declared schemas."""

import os
import tempfile

from lotlens.operators.extract import load_houses
from lotlens.sources.external import read_house_csv
from lotlens.sources.tables import SCHEMAS, read_table


def test_house_csv_keeps_every_row(spark):
    # A made-up house file: CRLF line ends, non-ASCII names, trailing spaces, a note in
    # the unnamed fifth column, text programme ids and blank house ids.
    text = (
        "programme,house,name,client,\r\n"
        "4410,4410,Åsbrinks Auktioner ,true,\r\n"
        "ah-044x,1282,Österösters Auctions,true,moved to new platform\r\n"
        "8223,,Dallunds Vente aux Enchères,false,\r\n"
    )
    folder = tempfile.mkdtemp(prefix="lotlens-test-", dir="/tmp")
    path = os.path.join(folder, "houses.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = {r["program_id"]: r for r in load_houses(read_house_csv(spark, path)).collect()}
    assert len(rows) == 3
    assert rows["4410"]["house_name"] == "Åsbrinks Auktioner "
    assert rows["ah-044x"]["house_id"] == 1282
    assert rows["8223"]["house_id"] is None and rows["8223"]["is_client"] is False


def test_parquet_tables_read_with_declared_schema(spark, sf0001):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, sf0001, name)
        assert df.schema == schema, name
