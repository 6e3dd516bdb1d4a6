"""Small hand-made inputs with known answers (made up for the tests)."""

WINDOW_LINES = [
    "1000,A,sports,u1,0.5",
    "1100,B,news,u2,0",
    "3000,A,sports,u3",
    "1200,B,news,u4,0.0625",
    "2000,A,music,u5,0.75",
    "1300,B,news,u6,0.03125",
    "4000,A,sports,u1,0.25",
    "4100,A,sports,u2,0.25",
    "4200,A,sports,u3,1",
    "5000,A,sports,u4",
    "-30,C,news,u1",
    "-20,C,news,u2",
    "-10,C,news,u3",
]

# ad_id, window_no, last_seq, max_ts_ms, category, score_sum, n for size 3
WINDOW_SUMMARIES = {
    ("A", 0, 4, 3000, "music", 11.25, 3),
    ("A", 1, 8, 4200, "sports", 1.5, 3),
    ("B", 0, 5, 1300, "news", 0.09375, 3),
    ("C", 0, 12, 0, "news", 30.0, 3),
}

NOW_MS = 10_000
REPORT_LINES = {
    "(7000,music,3.75,00:00:10)",
    "(5800,sports,0.5,00:00:10)",
    "(10000,news,10.0,00:00:10)",
}


def window_lines_df(spark):
    return spark.createDataFrame(
        [(i, line) for i, line in enumerate(WINDOW_LINES)], "seq bigint, line string"
    )
