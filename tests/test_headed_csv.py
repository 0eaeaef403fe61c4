import os

import pytest

from sparkstat.sources.headed_csv import read_headed_csv

# Invented rows with everything that makes comma-separated text hard to read.
ROWS = [
    ("1", "1.0", "007", "plain", ""), ("2", "-inf", "12", ' outer blanks, and a comma ', ""), ("3", "1.5E-7", "", 'a "quoted" word', ""),
    ("-4", "", "9", "two\nlines\r\nand Ünicode ☃", ""), ("5", "inf", "10", "", ""), ("6", "0.30000000000000004", "11", "id,w", ""),
]
TYPES = {"id": "bigint", "w": "double", "code": "string", "note": "string", "nothing": "string"}


@pytest.mark.parametrize("files", [1, 2, 6])
def test_any_spread_over_files(spark, out_dir, files):
    quoted = ['"' + '","'.join(v.replace('"', '""') for v in r) + '"' for r in ROWS]
    for i in range(files):
        with open(os.path.join(out_dir, f"part{i}.csv"), "w", newline="") as out:
            out.write("\n".join([",".join(TYPES), *quoted[i::files]]) + "\n")
    rows, types = read_headed_csv(spark, out_dir)
    assert {r["column"]: r["type"] for r in types.collect()} == dict(rows.dtypes) == TYPES
    want = {(int(i), float(w) if w else None, c or None, n or None, None) for i, w, c, n, _ in ROWS}
    assert {tuple(r) for r in rows.collect()} == want


def test_other_headers_are_an_error(spark, out_dir):
    for name, header in (("a", "x,y"), ("b", "y,x")):
        with open(os.path.join(out_dir, f"{name}.csv"), "w") as out:
            out.write(f"{header}\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_headed_csv(spark, out_dir)[0].collect()
