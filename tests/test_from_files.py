"""The report batches run from delimited text files. All file contents are made up for the test."""

from __future__ import annotations

import os

from feedlens.from_files import main


def _write(folder: str, files: dict[str, str]) -> None:
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def _report(spark, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


def test_directory_reports_from_text_files(spark, scratch):
    inputs, out = os.path.join(scratch, "directory"), os.path.join(scratch, "directory_reports")
    # Ratings off the half-step grid, whose sums as doubles can end just below a half.
    rows = [f"{u},10,{r},1" for u, r in enumerate(["3.7", "3.7", "3.75", "3.85"], 1)]
    _write(inputs, {
        "ratings_1.txt": "\n".join(["oops", *rows]),
        "ratings_2.txt": "1,20,5.0,1500000000\n9,20,4.0\n",
        "movies.txt": "10,Tea, With Milk (1999),Drama|Comedy\n20,Alone (2001),Drama\n",
        "users.txt": "1,F,18,1,00000\n2,M,40,2,00000\n3,M,17,2,00000\n4,M,60,2,00000\n",
    })
    dimensions = [a for n in ("movies", "users") for a in (f"--{n}", os.path.join(inputs, f"{n}.txt"))]
    assert main(["directory", inputs, *dimensions, "--min-ratings", "4", "--out", out]) == 0
    assert _report(spark, f"{out}/title_ratings/report") == [
        "Alone (2001)\tAverage rating: 4.5 (Total ratings: 2)",
        "Tea, With Milk (1999)\tAverage rating: 3.8 (Total ratings: 4)",
        "",
        "Tea, With Milk (1999)\tis the highest rated movie with an average rating of 3.75 among movies with at least 4 ratings.",
    ]
    assert _report(spark, f"{out}/genre_ratings/report") == ["Comedy\tAvg: 3.75, Count: 4", "Drama\tAvg: 4.00, Count: 6"]
    assert _report(spark, f"{out}/title_gender/report")[1] == "Tea, With Milk (1999)\tMale: 3.77, Female: 3.70"
    assert _report(spark, f"{out}/title_age/report")[1] == "Tea, With Milk (1999)\t0-18: 3.73 18-35: NA 35-50: 3.70 50+: 3.85"


def test_review_reports_from_text_files(spark, scratch):
    inputs, out = os.path.join(scratch, "review_files"), os.path.join(scratch, "review_file_reports")
    _write(inputs, {
        "reviews.csv": "1;warm clean room;hotel;room;positive\n2;the cold room;hotel;room;negative\n",
        "stop.txt": "the\n",
    })
    assert main(["reviews", f"{inputs}/reviews.csv", "--stopwords", f"{inputs}/stop.txt", "--out", out]) == 0
    assert _report(spark, f"{out}/aspect") == ["room\t2"]
    assert _report(spark, f"{out}/top_negative_words") == ["hotel\thotel\tcold\t1", "hotel\thotel\troom\t1"]
