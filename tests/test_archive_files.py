"""Importing archived text files: line numbers, byte-order marks and splits."""

import os

import pytest
from adpulse.sources.archive import read_archive_files

# Made-up files; the second begins with two byte-order marks, and some lack a last line feed.
FILES = {
    "b/one.log": "1,A,x,u,0.5\n2,A,x,u\r\n\n3,B,ö,u,0.1\n",
    "a b/é+%41.log": "﻿﻿4,A,x,u\n5,A,x,u\n",
    "a b/last.log": "﻿6,A,x,u",
    "B/only.log": "nothing to parse",
    "b/mark.log": "﻿\n7,A,x,u,1\n",
    "b/long.log": "".join(f"{k},A,x,{'u' * (k % 40)},0.25\n" for k in range(120)),
    "b/empty.log": "",
}


@pytest.fixture
def folder(scratch):
    for name, text in FILES.items():
        path = os.path.join(scratch, "tree", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(text.encode())
    return os.path.join(scratch, "tree")


@pytest.mark.parametrize("split_bytes", ["128MB", "700", "90"])
def test_numbers_do_not_depend_on_splits(spark, folder, split_bytes):
    want = []
    for name in sorted(FILES, key=str.encode):
        lines = FILES[name].split("\n")
        lines = lines[:-1] if lines[-1] == "" else lines
        want += [(len(want) + k, name, k, line) for k, line in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        assert sorted(map(tuple, read_archive_files(spark, folder).collect())) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
