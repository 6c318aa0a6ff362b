"""Heuristics that classify HTML elements as article, ad or boilerplate by tag, role, class name and id."""

import re
from collections.abc import Mapping

# Boilerplate tags and roles, based on the HTML and ARIA standards.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog search".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert".split()
)

# Keywords in class names and ids: ads, other boilerplate, ambiguous words that can also be an article's topic, and
# layout words that only describe position or shape.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """promo nav navbar breadcrumb breadcrumbs pagination pager toolbar topbar masthead header footer sidebar widget
    newsletter subscribe signup login cookie cookies gdpr popup comment comments disqus""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising sponsor banner navigation menu copyright aside related recommended share sharing social consent
    notice alert modal reply replies""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form icons inline inner
    item items left link links list main media page panel post posts right section site slot stories text thread tools
    top unit wrap wrapper""".split()
)

# Names such as "has-sidebar", "tag-social" or "comments-open" describe the article and do not indicate boilerplate.
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    r"^(tag|category)-|(?<![a-z])(has|with|no)-|comments?-(open|closed|enabled|disabled)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_article(tag: str, attributes: Mapping[str, str]) -> bool:
    """Return whether an element's tag, role or itemprop marks it as an article."""
    return (
        tag == "article"
        or attributes.get("role") == "article"
        or attributes.get("itemprop") == "articleBody"
    )


def is_advert(attributes: Mapping[str, str]) -> bool:
    """Return whether an element's class names contain an ad keyword."""
    return any(
        _words(name) & _ADVERT_WORDS for name in attributes.get("class", "").split()
    )


def find_boilerplate_signals(
    tag: str, attributes: Mapping[str, str], in_content: bool
) -> set[str]:
    """Return the tag, role and keywords that suggest an element is boilerplate.

    Inside an article or the main content, ids are often generated from headings, as in "related-work". There, an id,
    or a class whose only keywords are ambiguous, counts only if all its other words are layout words.
    """
    signals = {tag} & BOILERPLATE_TAGS | {attributes.get("role")} & _BOILERPLATE_ROLES
    for attribute in ("class", "id"):
        for words in map(_words, attributes.get(attribute, "").split()):
            keywords = words & _BOILERPLATE_WORDS | words & _AMBIGUOUS_WORDS
            if (
                not in_content
                or words - keywords <= _LAYOUT_WORDS
                or attribute == "class"
                and words & _BOILERPLATE_WORDS
            ):
                signals |= keywords
    return signals


def _words(name: str) -> set[str]:
    return (
        set()
        if _DESCRIPTIVE_NAME_PATTERN.search(name)
        else set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
    )
