"""Watchlists used to screen signups. Each deployment should supply its own."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Watchlists:
    # Domains of disposable email providers.
    disposable_domains: tuple[str, ...] = (
        "fleetbox.example",
        "oncemail.example",
        "voidpost.example",
    )
    # Disposable provider names. A match anywhere in an address raises the email risk.
    disposable_names: tuple[str, ...] = ("fleetbox", "oncemail")
    # Domains of major email providers.
    common_domains: tuple[str, ...] = (
        "postbay.example",
        "mailnest.example",
        "inboxly.example",
    )
    # Lowercase user agent substrings that identify bots and mobile devices.
    bot_agents: tuple[str, ...] = (
        "bot",
        "crawler",
        "spider",
        "scraper",
        "python-requests",
        "curl",
        "wget",
        "selenium",
        "headless",
        "phantom",
    )
    mobile_agents: tuple[str, ...] = ("iphone", "android", "mobile")
    # Countries whose IP addresses are treated as higher risk.
    high_risk_countries: tuple[str, ...] = ("NG", "PK", "BD", "VN", "ID", "GH", "KE")


DEFAULT_WATCHLISTS = Watchlists()
