"""The genre job from delivered lines of several folders to saved text."""

from __future__ import annotations

from cinemetric.plans.files_job import genre_lines_of_deliveries, tag_result_from_lines
from cinemetric.sources.delimited import scan_movies, scan_ratings


def test_headers_in_any_case_and_blanks_are_skipped(spark, tmp_path):
    lines = [("a/movies.csv", "movieId,title,genres"), ("a/movies.csv", "1,One,Drama|War"), ("b/movies.csv", "MOVIEID,TITLE,GENRES"),
             ("b/movies.csv", '2,"Two, too",Drama'), ("b/movies.csv", "  "), ("a/ratings.csv", "USERID,MOVIEID,RATING,TIMESTAMP"),
             ("a/ratings.csv", "7,1,4,0"), ("b/ratings.csv", "8,1,3.0,0"), ("b/ratings.csv", "8,2,2.0,0"), ("b/ratings.csv", "8,9,5.0,0")]
    found = genre_lines_of_deliveries(spark.createDataFrame(lines, "file string, line string"), str(tmp_path / "out"))
    assert [(r.line_no, r.line) for r in found.orderBy("line_no").collect()] == [
        (1, "Drama:2.75,2,3"), (2, "War:3.5,1,2"), (3, "null:5.0,1,1")]


def test_scans_skip_headers_in_any_case_inside_files(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('1,One,Drama\nMOVIEID,TITLE,GENRES\n2,"Two, too",War\nmovieId,title,genres\n')
    (tmp_path / "ratings.csv").write_text("7,1,4,0\nUSERID,MOVIEID,RATING,TIMESTAMP\n8,2,3.5,0\nuserid,movieid,rating,timestamp\n")
    assert sorted(map(tuple, scan_movies(spark, str(tmp_path / "movies.csv")).collect())) == [(1, "Drama"), (2, "War")]
    assert sorted(map(tuple, scan_ratings(spark, str(tmp_path / "ratings.csv")).collect())) == [(1, 4.0), (2, 3.5)]


def test_quoted_empty_tag_name_is_missing(spark):
    lines = [("a/genome-tags.csv", line) for line in ('5,""', "6,", '7,"a ""b"", c"', "TAGID,TAG")] + [("a/genome-scores.csv", "1,5,0.5")]
    found = tag_result_from_lines(spark.createDataFrame(lines, "file string, line string"))
    assert sorted(map(tuple, found.collect())) == [(5, None, 0.5), (6, None, None), (7, 'a "b", c', None)]
