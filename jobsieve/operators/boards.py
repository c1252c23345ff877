"""Per-board definitions for extracting offer fields from scraped pages.

A board only builds column expressions that map page columns to offer fields.
``operators.extraction`` runs the scans and the join for all boards at once. To add a board,
subclass ``Board``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from jobsieve.functions.json_text import (
    get_json_path,
    extract_embedded_json,
    find_last_member_with_key,
)
from jobsieve.functions.lists import format_bullet_list, format_list, format_nested_list
from jobsieve.functions.markup import Selector, attribute, elements, first, last, text
from jobsieve.functions.postings import format_salary, seniority_by_words
from jobsieve.functions.text import join_sections

Fields = dict[str, Column]

ANCHOR = Selector("a")
HEADING = Selector("h2")
PAGE_DATA = Selector("script", "id", "__NEXT_DATA__")


@dataclass(frozen=True)
class Board(ABC):
    """Base class defining a job board's name, base URL and page parsing logic."""

    name: str
    base_url: str = ""

    # Selector for the script element that must contain JSON, keyed by page kind.
    scripts: ClassVar[dict[str, Selector]] = {}

    def at(self, base_url: str) -> Board:
        """Return a copy of this board with a different base URL."""
        return replace(self, base_url=base_url)

    @abstractmethod
    def cards(self, html: Column) -> Column:
        """Extract a listing page's cards as an array in page order."""

    @abstractmethod
    def link(self, card: Column) -> Column:
        """Return the card's URL relative to ``base_url``, or null if it has no link."""

    def card_fields(self, card: Column, listing_url: Column) -> Fields:
        """Extract the offer fields available on the listing card."""
        return {}

    def wants_details(self, card: Column) -> Column:
        """Return whether the card should be enriched from its detail page."""
        return lit(True)

    def may_read(self, url: Column, html: Column) -> Column:
        """Return a cheap prefilter that matches every detail page this board can use."""
        return url.startswith(self.base_url)

    def payload(self, html: Column) -> Column:
        """Extract the part of a detail page passed to ``detail_fields``. Evaluated only once."""
        return html

    @abstractmethod
    def detail_fields(self, payload: Column) -> Fields:
        """Extract the offer fields available on the detail page."""

    def derived_fields(self) -> Fields:
        """Derive fields from the joined offer's columns, where missing values are null."""
        return {}


class AlderBoard(Board):
    """Board with link-only HTML cards. All fields come from the detail page's JSON."""

    scripts = {"detail": PAGE_DATA}

    # HTML selector and the schema of the JSON fields to extract.
    CARD = Selector("div", "item", "[object Object]")
    OFFER = """struct<
        title string, companyName string, body string,
        workplaceType struct<value string>, workingTime struct<label string>,
        experienceLevel struct<value string>, category struct<name string>,
        employmentTypes array<struct<type string, fromPln string, toPln string>>,
        requiredSkills array<struct<name string>>>"""

    def cards(self, html: Column) -> Column:
        return elements(html, self.CARD)

    def link(self, card: Column) -> Column:
        return attribute(first(card, ANCHOR), "href")

    def payload(self, html: Column) -> Column:
        return get_json_path(
            extract_embedded_json(html, PAGE_DATA), "props.pageProps.offer", self.OFFER
        )

    def detail_fields(self, payload: Column) -> Fields:
        contracts = payload["employmentTypes"]
        return {
            "title": payload["title"],
            "description": text(payload["body"]),
            "key_words": format_list(payload["requiredSkills"]["name"]),
            "category": payload["category"]["name"],
            "salary": format_salary(contracts["fromPln"], contracts["toPln"]),
            "type_of_work": payload["workingTime"]["label"],
            "experience": payload["experienceLevel"]["value"],
            "employment_type": array_join(contracts["type"], ","),
            "operating_mode": payload["workplaceType"]["value"],
            "company_name": payload["companyName"],
        }

    def contracts(self, html: Column) -> Column:
        """Extract a detail page's contracts as ``[type, min salary, max salary]`` arrays."""
        return transform(
            self.payload(html)["employmentTypes"],
            lambda contract: array(
                contract["type"], contract["fromPln"], contract["toPln"]
            ),
        )


class BirchBoard(Board):
    """Plain HTML board. Only cards with the work-from-home badge are enriched with details."""

    # HTML selectors for listing pages, followed by those for detail pages.
    CARD = Selector("div", "class", "res-urswt")
    COMPANY = Selector("span", "class", "res-btchsq")
    PLACE = Selector("span", "class", "res-1qh7elo")
    BADGE = Selector("span", "data-at", "job-item-work-from-home")
    CONTRACT = Selector(
        "li", "class", "job-ad-display-ve6qfw at-listing__list-icons_contract-type"
    )
    CONTRACT_NAME = Selector("span", "class", "job-ad-display-1whr5zf")
    DESCRIPTION = Selector("div", "data-at", "job-ad-content")

    def cards(self, html: Column) -> Column:
        return elements(html, self.CARD)

    def link(self, card: Column) -> Column:
        return attribute(first(card, HEADING, ANCHOR), "href")

    def card_fields(self, card: Column, listing_url: Column) -> Fields:
        location_and_badge = join_sections(
            " ", text(first(card, self.PLACE)), text(first(card, self.BADGE))
        )
        return {
            "title": text(first(card, HEADING)),
            "category": listing_url,
            "operating_mode": when(self.wants_details(card), location_and_badge),
            "company_name": text(first(card, self.COMPANY)),
        }

    def wants_details(self, card: Column) -> Column:
        return first(card, self.BADGE).isNotNull()

    def detail_fields(self, payload: Column) -> Fields:
        return {
            "description": text(last(payload, self.DESCRIPTION)),
            "employment_type": text(
                first(last(payload, self.CONTRACT), self.CONTRACT_NAME)
            ),
        }


class CedarBoard(Board):
    """Board whose cards are anchors. Details are in JSON under a dynamic key, plus JSON-LD."""

    STATE = Selector("script", "id", "serverApp-state")
    scripts = {"detail": STATE}

    # HTML selectors and the schema of the JSON fields to extract.
    LIST = Selector("div", "class", "list-container ng-star-inserted")
    LINKED_DATA = Selector("script", "type", "application/ld+json")
    OFFER = """struct<
        title string, company struct<name string>,
        location struct<places array<struct<city string>>>,
        essentials struct<originalSalary struct<types map<string, string>>>,
        specs struct<dailyTasks array<string>>,
        requirements struct<description string, musts array<struct<value string>>>,
        basics struct<seniority string, category string>>"""

    def cards(self, html: Column) -> Column:
        containers = elements(html, self.LIST, outermost=True)
        return flatten(
            transform(containers, lambda container: elements(container, ANCHOR))
        )

    def link(self, card: Column) -> Column:
        return attribute(card, "href")

    def payload(self, html: Column) -> Column:
        graph = get_json_path(
            extract_embedded_json(html, self.LINKED_DATA), "@graph", "array<string>"
        )
        return struct(self._offer(html).alias("offer"), get(graph, 2).alias("posting"))

    def detail_fields(self, payload: Column) -> Fields:
        offer = payload["offer"]
        contracts = self._contract_types(offer)
        seniority = offer["basics"]["seniority"]
        tasks = offer["specs"]["dailyTasks"]
        requirements = offer["requirements"]
        return {
            "title": offer["title"],
            "description": join_sections(
                "", format_bullet_list(tasks), text(requirements["description"])
            ),
            "key_words": format_list(requirements["musts"]["value"]),
            "category": offer["basics"]["category"],
            "salary": format_nested_list(transform(map_values(contracts), self._range)),
            "type_of_work": get_json_path(
                payload["posting"], "jobLocationType", "string"
            ),
            "experience": coalesce(
                format_list(from_json(seniority, "array<string>")), seniority
            ),
            "employment_type": format_list(map_keys(contracts)),
            "operating_mode": get(offer["location"]["places"], 0)["city"],
            "company_name": offer["company"]["name"],
        }

    def contracts(self, html: Column) -> Column:
        """Extract a detail page's contracts as ``[type, min salary, max salary]`` arrays."""
        return transform(
            map_entries(self._contract_types(self._offer(html))),
            lambda entry: concat(
                array(entry["key"]), coalesce(self._range(entry["value"]), array())
            ),
        )

    @staticmethod
    def offer_member(state: Column) -> Column:
        """Return the key and JSON text of the page state member that contains the offer."""
        return find_last_member_with_key(state, "b", "title")

    def _offer(self, html: Column) -> Column:
        return get_json_path(
            self.offer_member(extract_embedded_json(html, self.STATE))["value"],
            "b",
            self.OFFER,
        )

    @staticmethod
    def _contract_types(offer: Column) -> Column:
        return offer["essentials"]["originalSalary"]["types"]

    @staticmethod
    def _range(contract: Column) -> Column:
        return get_json_path(contract, "range", "array<string>")


class DogwoodBoard(Board):
    """Board with JSON listing and detail pages. Listings hold grouped offers with absolute URLs."""

    scripts = {"listing": PAGE_DATA, "detail": PAGE_DATA}

    # Paths and schemas of the JSON fields to extract.
    GROUPS = "props.pageProps.data.jobOffers.groupedOffers"
    GROUP = """struct<
        jobTitle string, companyName string, salaryDisplayText string, technologies array<string>,
        offers array<struct<offerAbsoluteUri string>>>"""
    QUERIES = "props.pageProps.dehydratedState.queries"
    OFFER = """struct<
        sections array<struct<
            model struct<paragraphs array<string>, bullets array<string>>,
            subSections array<struct<model struct<bullets array<string>>>>>>,
        attributes struct<
            categories array<struct<name string>>,
            employment struct<
                workModes array<struct<code string>>,
                typesOfContracts array<struct<name string>>,
                positionLevels array<struct<name string>>>>>"""

    def at(self, base_url: str) -> Board:
        return self

    def cards(self, html: Column) -> Column:
        groups = get_json_path(
            extract_embedded_json(html, PAGE_DATA), self.GROUPS, "array<string>"
        )
        return transform(groups, lambda group: from_json(group, self.GROUP))

    def link(self, card: Column) -> Column:
        return get(card["offers"], 0)["offerAbsoluteUri"]

    def card_fields(self, card: Column, listing_url: Column) -> Fields:
        return {
            "title": card["jobTitle"],
            "key_words": format_list(card["technologies"]),
            "salary": card["salaryDisplayText"],
            "company_name": card["companyName"],
        }

    def may_read(self, url: Column, html: Column) -> Column:
        return html.contains("dehydratedState")

    def payload(self, html: Column) -> Column:
        schema = f"array<struct<state struct<data {self.OFFER}>>>"
        queries = get_json_path(
            extract_embedded_json(html, PAGE_DATA), self.QUERIES, schema
        )
        return get(queries, 0)["state"]["data"]

    def detail_fields(self, payload: Column) -> Fields:
        overview, tasks, requirements = (
            get(payload["sections"], index) for index in (1, 2, 3)
        )
        employment = payload["attributes"]["employment"]
        return {
            "description": join_sections(
                "\n",
                get(overview["model"]["paragraphs"], 0),
                format_bullet_list(tasks["model"]["bullets"]),
                format_bullet_list(
                    get(requirements["subSections"], 0)["model"]["bullets"]
                ),
            ),
            "category": format_list(payload["attributes"]["categories"]["name"]),
            "experience": format_list(employment["positionLevels"]["name"]),
            "employment_type": format_list(employment["typesOfContracts"]["name"]),
            "operating_mode": get(employment["workModes"], 0)["code"],
        }

    def derived_fields(self) -> Fields:
        return {"description": coalesce("description", lit("\n\n"))}


class ElmBoard(Board):
    """Plain HTML board with no seniority field; it is inferred from the title and description."""

    # HTML selectors for listing pages, followed by those for detail pages.
    CARD = Selector("div", "class", "job_seen_beacon")
    COMPANY = Selector("span", "data-testid", "company-name")
    TYPE_OF_WORK = Selector("div", "data-testid", "jobsearch-OtherJobDetailsContainer")
    DESCRIPTION = Selector("div", "id", "jobDescriptionText")

    def cards(self, html: Column) -> Column:
        return elements(html, self.CARD)

    def link(self, card: Column) -> Column:
        return attribute(first(card, HEADING, ANCHOR), "href")

    def card_fields(self, card: Column, listing_url: Column) -> Fields:
        return {
            "title": text(first(card, HEADING)),
            "company_name": text(first(card, self.COMPANY)),
        }

    def detail_fields(self, payload: Column) -> Fields:
        return {
            "description": text(first(payload, self.DESCRIPTION)),
            "type_of_work": text(first(payload, self.TYPE_OF_WORK)),
        }

    def derived_fields(self) -> Fields:
        return {"experience": seniority_by_words("title", "description")}


ALDER = AlderBoard("alder", "https://alder.example")
BIRCH = BirchBoard("birch", "https://birch.example")
CEDAR = CedarBoard("cedar", "https://cedar.example")
DOGWOOD = DogwoodBoard("dogwood")
ELM = ElmBoard("elm", "https://elm.example")

ALL_BOARDS = (ALDER, BIRCH, CEDAR, DOGWOOD, ELM)
ACTIVE_BOARDS = (ALDER, CEDAR, DOGWOOD)


def choose_board(choice: str) -> Board:
    """Resolve a ``name`` or ``name=base_url`` string to a board."""
    name, _, base_url = choice.partition("=")
    for board in ALL_BOARDS:
        if board.name == name:
            return board.at(base_url or board.base_url)
    raise ValueError(f"There is no board {name!r}.")
