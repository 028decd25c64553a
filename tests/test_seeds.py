"""Seeds written as CSV text and loaded with their declared types."""

from __future__ import annotations

from quoteflow.sources.raw import SCHEMAS
from quoteflow.sources.seeds import load_seeds

# Made-up names with everything that CSV files get wrong.
NAMES = [" lead", "trail ", "a,b", 'say "hi"', "back\\slash", "ends\\", "two\nlines", "cr\r\nlf", "Łódź – é", "None", "#x", "'", '"', ",", "  "]


def quoted(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def write(path, header, rows):
    text = "\n".join([",".join(header), *[",".join(map(quoted, row)) for row in rows]]) + "\n"
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_seeds_come_back_as_written(spark, tmp_path):
    rows = [(f"{k:07}", name, k % 2 == 0) for k, name in enumerate(NAMES)]
    rows += [("None", None, True), ("true", "", False), ("NaN", "x", None), ("0000001", "again", True)]
    sectors = [("ENERGY", "XXLE"), ("ENERGY", "XXLF"), ("TECHNOLOGY", None)]
    files = {
        "watchlist": write(tmp_path / "w.csv", SCHEMAS["watchlist"].fieldNames(), rows),
        "sector_etfs": write(tmp_path / "s.csv", SCHEMAS["sector_etfs"].fieldNames(), sectors),
    }
    for _ in range(2):  # loading again replaces the tables
        issues = load_seeds(spark, files, str(tmp_path / "tables"))
        got = spark.read.parquet(str(tmp_path / "tables/watchlist.parquet"))
        assert got.schema == SCHEMAS["watchlist"]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(((s, n or None, a) for s, n, a in rows), key=repr)
        assert sorted(map(tuple, issues.collect()), key=repr) == sorted(
            [
                ("watchlist", "company_name", "null", None, 2),
                ("watchlist", "is_active", "null", None, 1),
                ("watchlist", "symbol", "repeated", "0000001", 2),
                ("sector_etfs", "etf_symbol", "null", None, 1),
                ("sector_etfs", "sector", "repeated", "ENERGY", 2),
            ],
            key=repr,
        )
