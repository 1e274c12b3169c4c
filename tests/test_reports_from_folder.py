"""All reports from a folder of made-up text files equal the single report jobs."""

import os

from tessera.plans import reports
from tessera.sources.text import read_text_lines

FILES = {
    "ratings/a.txt": "u,m,r,t\n1::7::4.5::1000000000\n2::7::3::1100000000\nx::7\n1::8::five::1\n3::9::5::1200000000\r\n",
    "ratings/b.txt": "# note\n1,8,2,1000000001\n2;8;4;1300000000\n1,7,NaN,5\n" + "3,7,4,1400000000\n" * 4,
    "movies/m.txt": "7::One, two (1999)::Drama|Comedy\n8::Old::Drama\n",
    "movies/n.txt": "8::New::Action\n",
    "users/u.txt": "1::M::17::3::12345\n2::F::50::4::\n3::M::20::3::\n",
    "occupation.txt": "3,cook\r\n4,pilot\r\n\r\n",
}


def test_reports_from_folder(spark, scratch):
    # The folder's name occurs inside the paths as well.
    folder = f"{scratch}/ratings"
    for path, text in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "w", newline="") as f:
            f.write(text)
    found = {(r.report, r.item, r.line) for r in reports.reports_from_folder(spark, folder, f"{scratch}/out").collect()}
    lines = read_text_lines(spark, folder, base=folder)
    single = {
        "movie": reports.movie_rating_report, "genre": reports.genre_rating_report, "gender": reports.gender_rating_report,
        "age_group": reports.age_group_rating_report, "occupation": reports.occupation_rating_report, "year": reports.yearly_rating_report,
    }
    expected = {(name, None if r[0] is None else str(r[0]), r[1]) for name, job in single.items() for r in job(lines).collect()}
    assert found == expected and len({r[0] for r in found}) == 6
    rejected = {r.reason: r.n for r in spark.read.parquet(f"{scratch}/out/rejected").collect()}
    assert rejected == {r.outcome: r.n for r in reports.ingest.rating_ingest_audit(lines).collect() if r.outcome in rejected}
    assert sum(rejected.values()) == 2 or rejected["bad_number"] == 2
    text = "".join(r.value + "\n" for r in spark.read.text(f"{scratch}/out/movie").collect())
    assert "One, two (1999)" in text and "highest rated" in text.splitlines()[-1]
