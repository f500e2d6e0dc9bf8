import os

from hueline.sources.lines import read_lines


def test_line_numbers_survive_splits(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    expected = {}
    for f in range(3):
        # made-up landing lines, with blank and malformed ones among them
        lines = [f'{{"n":{i},"pad":"{"x" * (i % 50)}"}}' if i % 7 else ("" if i % 2 else "  {bad") for i in range(400 * (f + 1))]
        path = os.path.join(folder, f"events-{f}.json")
        with open(path, "w") as out:
            out.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines):
            expected[(f"file:{path}", i + 1)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.file_name, r.line_no): r.value for r in rows}
    assert got == expected
