"""Random synthetic pages in each board's layout, deliberately malformed for testing."""

import json

from tests.support import make_timestamp

HTML_FRAGMENTS = [
    "plain",
    "&amp;lt; &#x17C;&#322;&nbsp;R&D &lstrok; &apos;",
    '<img alt="a > b <div>">',
    "<!-- <div>hidden senior</div> -->",
    "<script>let tag = '</div>';</script><STYLE>p > b {}</STYLE>",
    "<div><div>junior</div> nested</div>",
    "<span>1 < 2</span><br/>\n",
]
WORDS = ["SQL", "a b", "", "null", 'q"\\', "{ż}", "x", "y", "z", "w" * 201]


class PageFactory:
    def __init__(self, rng):
        self.rng, self.pick = rng, rng.choice

    def captures(self):
        """Generate listing and detail pages for all boards, some with no HTML or a wrong source."""
        pick, pages = self.pick, {}
        for board in ("alder", "birch", "cedar", "dogwood", "elm"):
            for kind in ["listing"] * 8 + ["detail"] * 10:
                path = pick(
                    ["l1", "l2"] if kind == "listing" else ["1", "2", "3", "4?a=1&b=2"]
                )
                page = {
                    "url": f"https://{board}.example/{path}",
                    "fetched_at": make_timestamp(
                        pick([1, 1, 2]), pick([0, 0.5, 1, 1.5, 2.75])
                    ),
                    "source_name": pick([board] * 12 + ["other"]),
                    "kind": kind,
                    "html": pick(
                        [getattr(self, f"{board}_{kind}")()] * 10 + [None, ""]
                    ),
                }
                pages[page["url"], page["fetched_at"]] = page
        return list(pages.values())

    def alder_listing(self):
        return self.repeat(
            lambda: f"<div item='[object Object]'>{self.prose()}{self.link()}</div>"
        )

    def alder_detail(self):
        def make_contract():
            return {"type": self.word(), "fromPln": self.pay(), "toPln": self.pay()}

        offer = self.patchy(
            title=self.word(),
            companyName=self.word(),
            body=self.prose(),
            workplaceType=self.pick([{"value": self.word()}, "remote"]),
            workingTime={"label": self.word()},
            experienceLevel={"value": self.word()},
            category=self.pick([{"name": self.word()}, []]),
            employmentTypes=self.several(make_contract),
            requiredSkills=self.named(),
        )
        return self.page_data(offer=offer)

    def birch_listing(self):
        def make_card():
            classes = self.pick(["res-urswt", "x res-urswt y", "res-urswt-ad"])
            header = f"{self.link()}<h2>{self.link()}{self.prose()}</h2>"
            span_attrs = (
                "class=res-btchsq",
                "class=res-1qh7elo",
                "data-at=job-item-work-from-home",
            )
            return f'<div class="{classes}">{header}{"".join(map(self.span, span_attrs))}</div>'

        return self.repeat(make_card)

    def birch_detail(self):
        item = '<li class="job-ad-display-ve6qfw at-listing__list-icons_contract-type">'
        contracts = self.repeat(
            lambda: f"{item}{self.span('class=job-ad-display-1whr5zf')}</li>"
        )
        texts = self.repeat(
            lambda: f'<div data-at="job-ad-content">{self.prose()}</div>'
        )
        return contracts + texts

    def cedar_listing(self):
        start_tag = '<div class="list-container ng-star-inserted">'
        outside = self.link()
        outer = self.repeat(self.link)
        inner = self.repeat(self.link)
        return f"{outside}{start_tag}{outer}{start_tag}{inner}</div></div>"

    def cedar_detail(self):
        def make_contracts():
            return {
                name: {"range": self.several(self.pay)}
                for name in self.several(self.word)
            }

        offer = self.patchy(
            title=self.word(),
            company={"name": self.word()},
            location={"places": self.named("city")},
            essentials={"originalSalary": {"types": make_contracts()}},
            specs={"dailyTasks": self.several(self.word)},
            requirements=self.patchy(
                description=self.prose(), musts=self.named("value")
            ),
            basics=self.patchy(
                seniority=self.pick(["Mid", self.several(self.word)]),
                category=self.word(),
            ),
        )
        state = {
            "z": {"b": {"title": "Decoy"}},
            "a": {"b": offer},
            "n": 5,
            "q": {"b": ["title"]},
        }
        html = self.script("id=serverApp-state", state)
        graph = [1, {}, self.patchy(jobLocationType=self.word())]
        return html + self.script("type=application/ld+json", {"@graph": graph})

    def dogwood_listing(self):
        def make_group():
            board = self.pick(["dogwood"] * 5 + ["alder"])
            link = {
                "offerAbsoluteUri": f"https://{board}.example/{self.rng.randrange(1, 6)}"
            }
            return self.patchy(
                jobTitle=self.word(),
                companyName=self.word(),
                salaryDisplayText=self.word(),
                technologies=self.several(lambda: self.pick([None, self.word()])),
                offers=self.pick([[], [link], [link, {"offerAbsoluteUri": "second"}]]),
            )

        return self.page_data(
            data={"jobOffers": {"groupedOffers": self.several(make_group) * 2}}
        )

    def dogwood_detail(self):
        def make_section():
            bullets = self.several(self.word)
            paragraphs = self.several(self.word)
            return {"model": self.patchy(bullets=bullets, paragraphs=paragraphs)}

        sections = [
            {},
            make_section(),
            make_section(),
            {"subSections": self.several(make_section)},
        ]
        offer = self.patchy(
            sections=sections[: self.pick([2, 4, 4])],
            attributes=self.patchy(
                categories=self.named(),
                employment=self.patchy(
                    workModes=self.named("code"),
                    typesOfContracts=self.named(),
                    positionLevels=self.named(),
                ),
            ),
        )
        return self.page_data(dehydratedState={"queries": [{"state": {"data": offer}}]})

    def elm_listing(self):
        def make_card():
            heading = self.pick(["", f"<h2>{self.prose()}{self.link()}</h2>"])
            company = self.span("data-testid=company-name")
            return f"<div class=job_seen_beacon>{heading}{company}</div>"

        return self.repeat(make_card)

    def elm_detail(self):
        return (
            f"<div data-testid=jobsearch-OtherJobDetailsContainer>{self.prose()}</div>"
            f"<div id='jobDescriptionText'>{self.prose()}{self.pick(['</div>after', ''])}"
        )

    def prose(self):
        return "".join(self.rng.choices(HTML_FRAGMENTS, k=2))

    def word(self):
        return self.pick(WORDS)

    def pay(self):
        return self.pick([None, 100, 250.5, 12345678.5])

    def several(self, factory):
        return [factory() for _ in range(self.rng.randrange(3))]

    def named(self, field="name"):
        return self.several(lambda: {field: self.word()})

    def patchy(self, **fields):
        """Return a dict of ``fields`` with some randomly dropped or set to null."""
        present = {
            name: value for name, value in fields.items() if self.rng.random() > 0.08
        }
        return {
            name: value if self.rng.random() > 0.08 else None
            for name, value in present.items()
        }

    def repeat(self, factory):
        return (
            "".join(factory() for _ in range(self.rng.randrange(5)))
            + f"<!--{self.link()}-->"
        )

    def link(self):
        href = self.pick(["/1", "/2", "/3", "/4?a=1&amp;b=2", "/5"])
        attributes = [f'href="{href}"'] * 4 + [f"id=x HREF='{href}'", "data-href=/1"]
        return f"<a {self.pick(attributes)}>t</a>"

    def span(self, attribute):
        return self.pick(["", *[f"<span {attribute}>{self.prose()}</span>"] * 3])

    def script(self, attribute, payload):
        """Render a script tag with occasionally malformed JSON, preceded by two decoy tags."""
        pick = self.pick
        text = json.dumps(
            payload, indent=pick([None, 1]), ensure_ascii=pick([True, False])
        )
        text = (
            text.replace("</", "<\\/")
            .replace("<!", "\\u003c!")
            .replace("250.5", "250.50")
        )
        text = pick([text] * 12 + [text[:-1], text + "x", text.replace('"', "'")])
        name, value = attribute.split("=")
        start_tag = pick(
            [f'<script {name}="{value}">', f"<SCRIPT n='>' {name} = '{value}' async>"]
        )
        decoys = (
            f'<!-- {start_tag}{{}}</script> --><script data-{name}="{value}"></script>'
        )
        return f"{decoys}{start_tag}{text}</script>"

    def page_data(self, **properties):
        return self.script("id=__NEXT_DATA__", {"props": {"pageProps": properties}})
