"""The family rules stated directly over one roster, as a check on the distributed job.

Each person gets the first rule that applies: standing just above a mother, being a
mother, or belonging to a mother's run of children.
"""

from __future__ import annotations

from decimal import Decimal, InvalidOperation
from itertools import takewhile


def surname(person: dict) -> str | None:
    return (person["name"] or "").split()[-1] if (person["name"] or "").split() else None


def years(person: dict) -> Decimal | None:
    try:
        return Decimal((person["age"] or "").strip())
    except InvalidOperation:
        return None


def is_anchor(people: list[dict], i: int) -> bool:
    p = people[i]
    return i > 0 and p["children"] is not None and (p["sex"], p["marital_status"]) in {("Female", "Married"), ("Female", "Single")}


def children_of(people: list[dict], mother: int) -> range:
    """Places of the unbroken run of younger people who carry the surname of the person above her."""
    head, limit = surname(people[mother - 1]), years(people[mother])

    def belongs(i: int) -> bool:
        age = years(people[i])
        return None not in (head, limit, age) and surname(people[i]) == head and age < limit

    return range(mother + 1, mother + 1 + sum(1 for _ in takewhile(belongs, range(mother + 1, len(people)))))


def family_labels(people: list[dict]) -> list[str]:
    runs = {m: children_of(people, m) for m in range(len(people)) if is_anchor(people, m)}
    child_label = {i: surname(people[i]) for run in runs.values() for i in run}

    def label(i: int) -> str:
        own, below = surname(people[i]), runs.get(i + 1)
        married_man = (people[i]["sex"], people[i]["marital_status"]) == ("Male", "Married")
        if below is not None and own is not None and (len(below) or married_man):
            return own
        if runs.get(i):
            return surname(people[i - 1])
        return child_label.get(i, "")

    return [label(i) for i in range(len(people))]
