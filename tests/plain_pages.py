"""Unoptimized reference implementation of extraction, using the stdlib HTML and JSON parsers."""

import json
import re
from html.parser import HTMLParser

from jobsieve.schemas import CONTENT_FIELDS

BOARDS = ("alder", "birch", "cedar", "dogwood", "elm")


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children, self.closed = [], False

    def find_all(self, tag, attr_name=None, value=None):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                actual = child.attributes.get(attr_name) or ""
                attr_matches = (
                    attr_name is None
                    or value == actual
                    or (attr_name == "class" and value in actual.split())
                )
                matches += [child] * (
                    child.tag == tag and attr_matches
                ) + child.find_all(tag, attr_name, value)
        return matches

    def find(self, *selector, which=0):
        return (self.find_all(*selector) or [Node()])[which]

    @property
    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node()]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, attrs))
        if tag not in ("br", "img", "meta"):
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        while tag in [node.tag for node in self.path]:
            self.path[-1].closed = True
            if self.path.pop().tag == tag:
                break

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def parse_script_json(html, attr_name="id", value="__NEXT_DATA__"):
    """Parse a script tag's JSON and return (status, document), keeping numbers as strings."""
    script = parse(html).find("script", attr_name, value)
    if not script.tag:
        return "no_html" if html is None else "no_script", None
    try:
        text = "".join(script.children) if script.closed else ""
        return "ok", json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return "malformed", None


def get_json_path(value, path):
    """Resolve a dotted JSON path, where a number is an array index and * selects all elements."""
    segment, _, rest = path.partition(".")
    if not path:
        return value
    if isinstance(value, list) and segment == "*":
        return [get_json_path(element, rest) for element in value]
    if isinstance(value, list) and segment.isdigit() and int(segment) < len(value):
        return get_json_path(value[int(segment)], rest)
    return get_json_path(value.get(segment), rest) if isinstance(value, dict) else None


def list_text(value):
    def format_element(item):
        if item is None or isinstance(item, list):
            return list_text(item) or "NULL"
        if item.lower() in ("", "null") or re.search(r'[\s,{}"\\]', item, re.ASCII):
            return '"' + item.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return item

    return (
        "{" + ",".join(map(format_element, value)) + "}"
        if isinstance(value, list)
        else value
    )


def _format_list(items):
    return "" if items is None else "[" + ", ".join(f"'{item}'" for item in items) + "]"


def extract_cedar_offer(html):
    """Return the offer's key and body from a cedar page's embedded state JSON."""
    state = parse_script_json(html, "id", "serverApp-state")[1]
    bodies = {key: get_json_path(entry, "b") for key, entry in (state or {}).items()}
    candidates = [
        (key, body)
        for key, body in bodies.items()
        if isinstance(body, dict) and "title" in body
    ]
    return candidates[-1] if candidates else (None, None)


def cards(board, html):
    """Return a (card, URL) pair for each job card on a listing page."""
    if board == "dogwood":
        groups = (
            get_json_path(
                parse_script_json(html)[1],
                "props.pageProps.data.jobOffers.groupedOffers",
            )
            or []
        )
        return [
            (group, get_json_path(group, "offers.0.offerAbsoluteUri"))
            for group in groups
        ]
    page = parse(html)
    if board == "cedar":
        containers = page.find_all("div", "class", "list-container ng-star-inserted")
        container_anchors = [
            anchor for container in containers for anchor in container.find_all("a")
        ]
        card_anchors = [
            (anchor, anchor)
            for anchor in page.find_all("a")
            if anchor in container_anchors
        ]
    elif board == "alder":
        card_anchors = [
            (card, card.find("a"))
            for card in page.find_all("div", "item", "[object Object]")
        ]
    else:
        card_nodes = page.find_all(
            "div", "class", {"birch": "res-urswt", "elm": "job_seen_beacon"}[board]
        )
        card_anchors = [(card, card.find("h2").find("a")) for card in card_nodes]
    hrefs = [(card, anchor.attributes.get("href")) for card, anchor in card_anchors]
    return [
        (card, None if href is None else f"https://{board}.example{href}")
        for card, href in hrefs
    ]


def _parse_alder(card, html, listing_url):
    offer = get_json_path(parse_script_json(html)[1], "props.pageProps.offer")
    employment_types = get_json_path(offer, "employmentTypes") or []
    return {
        "title": get_json_path(offer, "title"),
        "company_name": get_json_path(offer, "companyName"),
        "operating_mode": get_json_path(offer, "workplaceType.value"),
        "type_of_work": get_json_path(offer, "workingTime.label"),
        "experience": get_json_path(offer, "experienceLevel.value"),
        "category": get_json_path(offer, "category.name"),
        "employment_type": ",".join(get_json_path(employment_types, "*.type")),
        "key_words": list_text(get_json_path(offer, "requiredSkills.*.name")),
        "salary": "".join(
            f"{t['fromPln'] or ''} - {t['toPln'] or ''}" for t in employment_types
        ),
        "description": parse(get_json_path(offer, "body")).text,
    }


def _parse_birch(card, html, listing_url):
    fields = {
        "title": card.find("h2").text,
        "company_name": card.find("span", "class", "res-btchsq").text,
        "category": listing_url,
    }
    remote_badge = card.find("span", "data-at", "job-item-work-from-home")
    page = parse(html)
    if not remote_badge.tag:
        return fields
    contract_class = "job-ad-display-ve6qfw at-listing__list-icons_contract-type"
    contract = page.find("li", "class", contract_class, which=-1)
    return fields | {
        "operating_mode": f"{card.find('span', 'class', 'res-1qh7elo').text} {remote_badge.text}",
        "description": page.find("div", "data-at", "job-ad-content", which=-1).text,
        "employment_type": contract.find(
            "span", "class", "job-ad-display-1whr5zf"
        ).text,
    }


def _parse_cedar(card, html, listing_url):
    offer = extract_cedar_offer(html)[1]
    employment_types = get_json_path(offer, "essentials.originalSalary.types")
    json_ld = parse_script_json(html, "type", "application/ld+json")[1]
    return {
        "title": get_json_path(offer, "title"),
        "company_name": get_json_path(offer, "company.name"),
        "operating_mode": get_json_path(offer, "location.places.0.city"),
        "category": get_json_path(offer, "basics.category"),
        "experience": list_text(get_json_path(offer, "basics.seniority")),
        "key_words": list_text(get_json_path(offer, "requirements.musts.*.value")),
        "employment_type": employment_types is not None
        and list_text(list(employment_types)),
        "salary": employment_types is not None
        and list_text(get_json_path(list(employment_types.values()), "*.range")),
        "description": _format_list(get_json_path(offer, "specs.dailyTasks"))
        + parse(get_json_path(offer, "requirements.description")).text,
        "type_of_work": get_json_path(json_ld, "@graph.2.jobLocationType"),
    }


def _parse_dogwood(card, html, listing_url):
    offer = get_json_path(
        parse_script_json(html)[1],
        "props.pageProps.dehydratedState.queries.0.state.data",
    )
    employment = get_json_path(offer, "attributes.employment")
    sections = [
        get_json_path(offer, "sections.1.model.paragraphs.0") or "",
        _format_list(get_json_path(offer, "sections.2.model.bullets")),
        _format_list(get_json_path(offer, "sections.3.subSections.0.model.bullets")),
    ]
    return {
        "title": get_json_path(card, "jobTitle"),
        "company_name": get_json_path(card, "companyName"),
        "salary": get_json_path(card, "salaryDisplayText"),
        "key_words": list_text(get_json_path(card, "technologies")),
        "category": list_text(get_json_path(offer, "attributes.categories.*.name")),
        "operating_mode": get_json_path(employment, "workModes.0.code"),
        "employment_type": list_text(
            get_json_path(employment, "typesOfContracts.*.name")
        ),
        "experience": list_text(get_json_path(employment, "positionLevels.*.name")),
        "description": "\n".join(sections),
    }


def _parse_elm(card, html, listing_url):
    page = parse(html)
    title = card.find("h2").text
    description = page.find("div", "id", "jobDescriptionText").text
    levels = [
        level
        for level in ("junior", "senior")
        if level in title or level in description.lower()
    ]
    return {
        "title": title,
        "description": description,
        "company_name": card.find("span", "data-testid", "company-name").text,
        "type_of_work": page.find(
            "div", "data-testid", "jobsearch-OtherJobDetailsContainer"
        ).text,
        "experience": [*levels, "middle"][0],
    }


_PARSERS_BY_BOARD = dict(
    zip(BOARDS, (_parse_alder, _parse_birch, _parse_cedar, _parse_dogwood, _parse_elm))
)


def captures(pages, kind, boards=None):
    """Return pages of the given kind, deduplicated by fetch time and URL, oldest first."""
    pages_by_key = {
        (page["fetched_at"], page["url"]): page
        for page in pages
        if page["kind"] == kind
    }
    sorted_pages = [pages_by_key[key] for key in sorted(pages_by_key)]
    return [
        page for page in sorted_pages if boards is None or page["source_name"] in boards
    ]


def get_latest_detail_pages(pages):
    return {
        page["url"]: page
        for page in captures(pages, "detail")
        if page["html"] is not None
    }


def offers(pages, boards=BOARDS):
    details_by_url = get_latest_detail_pages(pages)
    records = []
    for listing in captures(pages, "listing", boards):
        board = listing["source_name"]
        for card_pos, (card, url) in enumerate(cards(board, listing["html"])):
            fields = _PARSERS_BY_BOARD[board](
                card, details_by_url.get(url, {}).get("html"), listing["url"]
            )
            records.append(
                {name: fields.get(name) or "" for name in CONTENT_FIELDS}
                | {"url": url, "source_name": board, "card_pos": card_pos}
                | {"listing_url": listing["url"], "fetched_at": listing["fetched_at"]}
            )
    return records
