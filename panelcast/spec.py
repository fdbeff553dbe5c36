"""Column names, date presets and the panel description shared by every job.

The engine works on an *entity-by-day panel*: one row per (date, entity) with
next-day targets, plus side tables of activity, daily state and sparse events
keyed the same way.  The baseball preset below names those columns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The 72 per-game player statistics, in the order the feature matrix uses them.
STAT_COLUMNS: tuple[str, ...] = (
    "gamesPlayedBatting", "flyOuts", "groundOuts", "runsScored", "doubles", "triples", "homeRuns",
    "strikeOuts", "baseOnBalls", "intentionalWalks", "hits", "hitByPitch", "atBats", "caughtStealing",
    "stolenBases", "groundIntoDoublePlay", "groundIntoTriplePlay", "plateAppearances", "totalBases",
    "rbi", "leftOnBase", "sacBunts", "sacFlies", "catchersInterference", "pickoffs",
    "gamesPlayedPitching", "gamesStartedPitching", "completeGamesPitching", "shutoutsPitching",
    "winsPitching", "lossesPitching", "flyOutsPitching", "airOutsPitching", "groundOutsPitching",
    "runsPitching", "doublesPitching", "triplesPitching", "homeRunsPitching", "strikeOutsPitching",
    "baseOnBallsPitching", "intentionalWalksPitching", "hitsPitching", "hitByPitchPitching",
    "atBatsPitching", "caughtStealingPitching", "stolenBasesPitching", "inningsPitched",
    "saveOpportunities", "earnedRuns", "battersFaced", "outsPitching", "pitchesThrown", "balls",
    "strikes", "hitBatsmen", "balks", "wildPitches", "pickoffsPitching", "rbiPitching",
    "gamesFinishedPitching", "inheritedRunners", "inheritedRunnersScored",
    "catchersInterferencePitching", "sacBuntsPitching", "sacFliesPitching", "saves", "holds",
    "blownSaves", "assists", "putOuts", "errors", "chances",
)

TARGETS: tuple[str, ...] = ("target1", "target2", "target3", "target4")

# Activity block of the feature matrix: rollup columns followed by the statistics.
ACTIVITY_HEAD: tuple[str, ...] = (
    "numGames", "hasGame", "home", "gameHour", "positionCode", "battingOrder",
)
ACTIVITY_COLUMNS: tuple[str, ...] = ACTIVITY_HEAD + STAT_COLUMNS

DateRange = tuple[dt.date | None, dt.date | None]


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Playing seasons (inclusive bounds) of the baseball preset.
SEASONS: tuple[DateRange, ...] = (
    (d("2018-03-29"), d("2018-10-01")),
    (d("2019-03-20"), d("2019-09-29")),
    (d("2020-07-23"), d("2020-09-27")),
)
# Seasons plus the open-ended current season used for training rows.
SEASONS_AND_CURRENT: tuple[DateRange, ...] = SEASONS + ((d("2021-04-01"), None),)

# Opening windows per season for the year encoding; both bounds are excluded.
YEAR_WINDOWS: tuple[DateRange, ...] = (
    (d("2018-03-29"), d("2018-04-28")),
    (d("2019-03-20"), d("2019-04-19")),
    (d("2020-07-23"), d("2020-08-22")),
    (d("2021-04-01"), d("2021-06-10")),
)
# Serving knows the whole current season, so its last window stays open.
SERVING_YEAR_WINDOWS: tuple[DateRange, ...] = YEAR_WINDOWS[:-1] + ((d("2021-04-01"), None),)

BASELINE_SPLIT = d("2020-01-01")      # median baseline: train before, validate on and after
MODEL_SPLIT = d("2021-06-10")         # learners: train before, hold out on and after
RECENT_FROM = d("2021-06-03")         # recent snapshot start for serving
MONTH_ENCODING_BEFORE = d("2020-01-01")
DEBUT_DEFAULT = d("2017-04-03")       # stand-in debut date for players without one
ROLLING_ROWS = 45                     # rows in the rolling history frame
LAG_DEPTH = 3


@dataclass(frozen=True)
class PanelSpec:
    """Names of the panel's columns, so jobs are not tied to one data set."""

    entity: str = "playerId"
    date: str = "date"
    targets: tuple[str, ...] = TARGETS
    activity_count: str = "numGames"
    clip: tuple[float, float] = (0.0, 100.0)
    stats: tuple[str, ...] = field(default=STAT_COLUMNS)

    @property
    def key(self) -> list[str]:
        return [self.date, self.entity]


BASEBALL = PanelSpec()

# Feed columns of the daily envelope, in delivery order.
FEEDS: tuple[str, ...] = (
    "nextDayPlayerEngagement", "playerBoxScores", "rosters", "transactions", "awards",
    "playerTwitterFollowers", "games", "teamBoxScores", "standings", "events", "teamTwitterFollowers",
)
