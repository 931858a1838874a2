"""Fields read out of JSON text columns.

Each column is parsed once with ``from_json`` against the small schema the
report needs; invalid, truncated or null JSON parses to null, so a bad row
yields a null field instead of an error or a half-read value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OWNER_ROLE = "owner"

_MEMBERS = "array<struct<role:string,business_user_id:string>>"
_BLOCK = "struct<link:string,call_to_action:struct<value:struct<link:string>>>"
_STORY = f"struct<video_data:{_BLOCK},link_data:{_BLOCK},photo_data:{_BLOCK}>"
_ASSET_FEED = "struct<link_urls:array<struct<website_url:string>>>"
_FEEDBACK = "struct<global:string>"

# Story-spec blocks searched for a landing link, in order of preference.
STORY_BLOCKS = ("video_data", "link_data", "photo_data")


def _parsed(text: Column, schema: str) -> Column:
    """The value of a JSON text, or null unless all of it is valid JSON.

    A parser stops at the end of the first value and never sees what follows.
    The text is therefore read as the only element of an array, where anything
    after the value is an error unless it closes the array, and again as the
    only field of an object: no text can close both.
    """
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", strict)
    return F.when((F.size(element) == 1) & (F.size(field) == 1), F.try_element_at(element, F.lit(1)))


def first_member(members_json: Column) -> Column:
    """First element of a JSON array of {role, business_user_id} objects.

    Only a JSON array counts (a bare object is not read as a one-element
    array).
    """
    is_array = F.ltrim(F.translate(members_json, "\t\r\n", "   ")).startswith("[")
    return F.when(is_array, F.try_element_at(_parsed(members_json, _MEMBERS), F.lit(1)))


def first_member_role(members_json: Column) -> Column:
    return first_member(members_json).getField("role")


def owner_user_id(members_json: Column) -> Column:
    """Owner's user id: the first member's id when its role is exactly 'owner'.

    The id may be stored as a JSON number or as text; anything that is not an
    integer gives null. An owner later in the array does not count.
    """
    m = first_member(members_json)
    return F.when(m.getField("role") == F.lit(OWNER_ROLE),
                  m.getField("business_user_id").try_cast("bigint"))


def _non_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def story_link(story_json: Column) -> Column:
    """Landing link of a story spec: per block (video, link, photo) the
    call-to-action link, then the block link; the first non-empty wins."""
    spec = _parsed(story_json, _STORY)
    candidates = []
    for block in STORY_BLOCKS:
        b = spec.getField(block)
        candidates.append(_non_empty(
            b.getField("call_to_action").getField("value").getField("link")))
        candidates.append(_non_empty(b.getField("link")))
    return F.coalesce(*candidates)


def asset_feed_link(asset_json: Column) -> Column:
    """Website URL of the first link of an asset feed spec, if non-empty."""
    urls = _parsed(asset_json, _ASSET_FEED).getField("link_urls")
    return _non_empty(F.try_element_at(urls, F.lit(1)).getField("website_url"))


def landing_link(story_json: Column, asset_json: Column) -> Column:
    """Story-spec link, else the asset-feed link, else null."""
    return F.coalesce(story_link(story_json), asset_feed_link(asset_json))


def review_global_text(feedback_json: Column) -> Column:
    """Text under the top-level key 'global' of review feedback JSON."""
    return _parsed(feedback_json, _FEEDBACK).getField("global")


def feedback_parts(global_text: Column) -> tuple[Column, Column]:
    """Split '{TYPE= description}' into (type, description).

    Braces are removed, the text is split on '='; the description loses its
    leading spaces; a missing part is ''; text after a second '=' is dropped.
    Null text gives (null, null).
    """
    body = F.translate(global_text, "{}", "")
    error_type = F.split_part(body, F.lit("="), F.lit(1))
    error_description = F.ltrim(F.split_part(body, F.lit("="), F.lit(2)))
    return error_type, error_description
