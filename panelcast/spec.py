"""The description of a panel: which columns identify a series, its time axis and its target."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names the columns of a keyed monthly panel.

    ``keys`` identify one series, ``time`` is the first day of the period, ``target`` the value
    to forecast and ``row_id`` the unique label of one (series, period) row.
    """

    keys: tuple[str, ...] = ("cfips",)
    time: str = "first_day_of_month"
    target: str = "microbusiness_density"
    row_id: str = "row_id"

    @property
    def key_list(self) -> list[str]:
        return list(self.keys)


DEFAULT_SPEC = PanelSpec()
