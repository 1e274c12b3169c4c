"""Report line formats, on small hand-made results."""

from tessera.plans import reports


def test_movie_and_best_lines(spark):
    stats = spark.createDataFrame([(1, "Heat (1995)", 3.625, 8), (2, "MovieID 2", 3.25, 4)],
                                  "movie_id bigint, title string, avg_rating double, n_ratings bigint")
    tabbed = dict((r.movie_id, r.line) for r in reports.movie_lines(stats).collect())
    assert tabbed[1] == "Heat (1995)\tAverage rating: 3.6 (Total ratings: 8)"
    plain = dict((r.movie_id, r.line) for r in reports.movie_lines(stats, "plain").collect())
    assert plain[1] == "Heat (1995) AverageRating: 3.63 (TotalRatings: 8)"
    best = reports.best_movie_line(stats.where("movie_id = 1"), "plain").collect()[0].line
    assert best == "Heat (1995) is the highest rated movie with an average rating of 3.63 among movies with at least 5 ratings."
    assert reports.best_movie_line(stats.where("false"), "tabbed").count() == 0
    assert reports.best_movie_line(stats.where("false"), "plain").collect()[0].line == "Not Found"


def test_cohort_and_genre_lines(spark):
    g = spark.createDataFrame([(1, "T", 4.125, None)], "movie_id bigint, title string, male_avg double, female_avg double")
    assert reports.gender_lines(g).collect()[0].line == "T\tMale: 4.13, Female: 0.00"
    assert reports.gender_lines(g, "plain").collect()[0].line == "T - Male_Avg: 4.13, Female_Avg: NA"
    a = spark.createDataFrame([(1, "T", None, 2.0, 3.5, None)],
                              "movie_id bigint, title string, age_0_18 double, age_18_35 double, age_35_50 double, age_50_plus double")
    assert reports.age_group_lines(a).collect()[0].line == "T\t0-18: NA  18-35: 2.00  35-50: 3.50  50+: NA"
    assert reports.age_group_lines(a, "plain").collect()[0].line == "T [0-18: NA, 18-35: 2.00, 35-50: 3.50, 50+: NA]"
    s = spark.createDataFrame([("Drama", 3.5, 2), ("Documentaries", 4.0, 1)], "genre string, avg_rating double, n_ratings bigint")
    lines = dict((r.genre, r.line) for r in reports.genre_lines(s).collect())
    assert lines["Drama"] == "Drama        Avg: 3.50, Count: 2"
    assert lines["Documentaries"] == "Documentaries Avg: 4.00, Count: 1"


def test_yearly_and_occupation_lines(spark):
    y = spark.createDataFrame([(2020, 3, 4.005)], "year int, n_ratings bigint, avg_rating double")
    assert reports.yearly_lines(y).collect()[0].line == "2020 - TotalRatings: 3, AverageRating: 4.01"
    o = spark.createDataFrame([(1, "pilot", 2.0, 5)], "occupation_id bigint, occupation string, avg_rating double, n_ratings bigint")
    assert reports.occupation_lines(o).collect()[0].line == "pilot - AverageRating: 2.00 (TotalRatings: 5)"


def test_report_job_writes_ordered_text(spark, root, scratch):
    from tessera.sources import read_table

    lines = read_table(spark, root, "text_lines")
    report = reports.write_report_job(reports.movie_rating_report(lines), lines, "movie_id", scratch)
    text = spark.read.text(f"{scratch}/report_text").collect()
    assert len(text) == report.count()
    assert "is the highest rated movie" in text[-1].value
    left_out = {r.reason for r in spark.read.parquet(f"{scratch}/left_out").collect()}
    assert {"too_few_fields", "bad_number", "no_genre"} <= left_out


def test_movie_report_matches_python(spark, root):
    """The whole movie report recomputed in plain Python from the parsed rows."""
    from decimal import ROUND_HALF_UP, Decimal

    from tessera.plans import ingest
    from tessera.sources import read_table

    lines = read_table(spark, root, "text_lines")
    parsed = ingest.parse_rating_lines(lines).collect()
    titles = {r.movie_id: r.title for r in ingest.parse_movie_lines(lines).collect()}
    sums = {}
    for r in parsed:
        s, n = sums.get(r.movie_id, (0.0, 0))
        sums[r.movie_id] = (s + r.rating, n + 1)

    def one(x):
        return str(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))

    expected = {}
    for m, (s, n) in sums.items():
        title = titles.get(m, f"MovieID {m}")
        expected[m] = f"{title}\tAverage rating: {one(s / n)} (Total ratings: {n})"
    best = min((m for m, (s, n) in sums.items() if n >= 5), key=lambda m: (-sums[m][0] / sums[m][1], m))
    bs, bn = sums[best]
    expected[None] = (f"{titles.get(best, f'MovieID {best}')} is the highest rated movie with an average rating of "
                      f"{one(bs / bn)} among movies with at least 5 ratings.")
    got = {r.movie_id: r.line for r in reports.movie_rating_report(lines).collect()}
    assert got == expected


def _half_up(x, places):
    from decimal import ROUND_HALF_UP, Decimal

    return str(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _parsed(spark, root):
    from tessera.plans import ingest
    from tessera.sources import read_table

    lines = read_table(spark, root, "text_lines")
    return (
        lines,
        ingest.parse_rating_lines(lines).collect(),
        {r.movie_id: r for r in ingest.parse_movie_lines(lines).collect()},
        {r.user_id: r for r in ingest.parse_user_lines(lines).collect()},
        {r.occupation_id: r.occupation for r in ingest.parse_occupation_lines(lines).collect()},
    )


def _means(pairs):
    acc = {}
    for key, value in pairs:
        s, n = acc.get(key, (0.0, 0))
        acc[key] = (s + value, n + 1)
    return {k: (s / n, n) for k, (s, n) in acc.items()}


def test_other_reports_match_python(spark, root):
    import datetime as dt

    lines, parsed, movies, users, occupations = _parsed(spark, root)
    title = lambda m: movies[m].title if m in movies else f"MovieID {m}"

    genre = _means((g, r.rating) for r in parsed if r.movie_id in movies for g in movies[r.movie_id].genres)
    want = {g: f"{g:<12} Avg: {_half_up(a, 2)}, Count: {n}" for g, (a, n) in genre.items()}
    assert {r.genre: r.line for r in reports.genre_rating_report(lines).collect()} == want

    by_gender = _means(((r.movie_id, users[r.user_id].gender), r.rating) for r in parsed
                       if r.user_id in users and users[r.user_id].gender)
    want = {}
    for m in {m for m, _ in by_gender}:
        part = lambda g: _half_up(by_gender[(m, g)][0], 2) if (m, g) in by_gender else "0.00"
        want[m] = f"{title(m)}\tMale: {part('M')}, Female: {part('F')}"
    assert {r.movie_id: r.line for r in reports.gender_rating_report(lines).collect()} == want

    def group(age):
        return "0-18" if age < 18 else "18-35" if age < 35 else "35-50" if age < 50 else "50+"

    by_age = _means(((r.movie_id, group(users[r.user_id].age)), r.rating) for r in parsed
                    if r.user_id in users and users[r.user_id].age is not None)
    want = {}
    for m in {m for m, _ in by_age}:
        parts = [f"{g}: {_half_up(by_age[(m, g)][0], 2) if (m, g) in by_age else 'NA'}" for g in ("0-18", "18-35", "35-50", "50+")]
        want[m] = f"{title(m)}\t" + "  ".join(parts)
    assert {r.movie_id: r.line for r in reports.age_group_rating_report(lines).collect()} == want

    by_occ = _means((users[r.user_id].occupation_id, r.rating) for r in parsed
                    if r.user_id in users and users[r.user_id].occupation_id in occupations)
    want = {o: f"{occupations[o]} - AverageRating: {_half_up(a, 2)} (TotalRatings: {n})" for o, (a, n) in by_occ.items()}
    assert {r.occupation_id: r.line for r in reports.occupation_rating_report(lines).collect()} == want

    by_year = _means((dt.datetime.fromtimestamp(r.ts, dt.timezone.utc).year, r.rating) for r in parsed if r.ts is not None)
    want = {y: f"{y} - TotalRatings: {n}, AverageRating: {_half_up(a, 2)}" for y, (a, n) in by_year.items()}
    assert {r.year: r.line for r in reports.yearly_rating_report(lines).collect()} == want


def test_rating_report_lines_cover_every_result(spark, root):
    from tessera.sources import read_table

    tables = [read_table(spark, root, n) for n in ("ratings", "movies", "users", "occupations")]
    out = reports.rating_report_lines(*tables)
    kinds = {(r.report, r.style): r.n for r in out.groupBy("report", "style").count().withColumnRenamed("count", "n").collect()}
    names = {"movie", "best_movie", "genre", "gender", "age_group", "occupation", "yearly"}
    assert set(kinds) == {(n, s) for n in names for s in ("tabbed", "plain")}
    assert kinds[("best_movie", "plain")] == 1
    assert kinds[("movie", "tabbed")] == kinds[("movie", "plain")]
