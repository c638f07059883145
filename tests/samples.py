"""Builders for small test inputs. All pages, teams and scores are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import numpy as np

from tests import brute_force

SEASON_START = dt.date(2015, 8, 1)


def day(number: int) -> dt.date:
    return SEASON_START + dt.timedelta(days=number)


def make_fixture(
    match_id, day_offset, host=1, guest=2, score=(1, 0), league_id=1, **overrides
) -> dict:
    return {
        "id": match_id,
        "league_id": league_id,
        "season_id": 1,
        "kickoff": dt.datetime.combine(day(day_offset), dt.time(15)),
        "is_result": True,
        "home_team_id": host,
        "away_team_id": guest,
        "home_goals": score[0],
        "away_goals": score[1],
    } | overrides


def shots(match_id, home=(), away=(), first_id=1) -> list[dict]:
    attempts = [(True, xg) for xg in home] + [(False, xg) for xg in away]
    return [
        {"id": first_id + offset, "match_id": match_id, "is_home": is_home, "xg": xg}
        for offset, (is_home, xg) in enumerate(attempts)
    ]


def true_parameters(num_teams: int, rho: float = -0.1) -> brute_force.Parameters:
    strengths = np.linspace(-0.3, 0.3, num_teams)
    offences = {
        ("offence", str(team + 1)): strength for team, strength in enumerate(strengths)
    }
    defences = {
        ("defence", str(team + 1)): -strength / 2
        for team, strength in enumerate(strengths)
    }
    return (
        {("base", ""): 0.1, ("home", ""): 0.25, ("rho", ""): rho} | offences | defences
    )


def simulate_league(
    num_teams: int, num_cycles: int, league_id: int = 1, days_apart: int = 7
) -> list[dict]:
    """Sample results from `true_parameters`, with a full double round-robin on each of `num_cycles` match days."""
    rng = np.random.default_rng(league_id)
    parameters = true_parameters(num_teams)
    rows = []
    for home_id, away_id in itertools.permutations(range(1, num_teams + 1), 2):
        pmf = brute_force.forecast_scorelines(parameters, home_id, away_id).ravel()
        for cycle, score_index in enumerate(
            rng.choice(len(pmf), num_cycles, p=pmf / pmf.sum())
        ):
            score = divmod(int(score_index), 26)
            rows.append(
                make_fixture(
                    league_id * 1_000_000 + len(rows),
                    cycle * days_apart,
                    home_id,
                    away_id,
                    score,
                    league_id,
                )
            )
    return rows


def to_reference_matches(fixtures: list[dict]) -> list[brute_force.Match]:
    return [
        brute_force.Match(
            row["kickoff"].date(),
            row["home_team_id"],
            row["away_team_id"],
            [(row["home_goals"], row["away_goals"], 1)],
        )
        for row in fixtures
    ]


def make_match_listing(
    match_id, finished=True, host="1", guest="2", **overrides
) -> dict:
    return {
        "id": str(match_id),
        "isResult": finished,
        "h": {"id": host, "title": f"Team {host}", "short_title": f"T{host}"},
        "a": {"id": guest, "title": f"Team {guest}", "short_title": f"T{guest}"},
        "goals": {"h": "1", "a": "0"},
        "xG": {"h": "1.5", "a": "0.5"},
        "datetime": "2015-08-01 15:00:00",
    } | overrides


def make_shot_document(xg="0.5") -> dict:
    return {
        "h": [{"id": "1", "xG": xg, "h_a": "h", "player_id": "9", "player": "Nine"}],
        "a": [],
    }


def script(variable: str, literal: str) -> str:
    return f"<html><script>\n\tvar {variable} \t= JSON.parse('{literal}'),\n other = JSON.parse('1');</script></html>"


def make_page_row(fetch_id: int, path: str, document, hour: int = 0) -> tuple:
    """Build a `site_pages` row. If `document` is None, the row contains an error page."""
    escaped = "".join(
        c if c.isalnum() else f"\\x{ord(c):02X}" for c in json.dumps(document)
    )
    html = (
        "<p>Gone</p>"
        if document is None
        else script("shotsData" if "match" in path else "datesData", escaped)
    )
    return fetch_id, f"https://example.org/{path}", dt.datetime(2018, 1, 1, hour), html
