"""Access registration is an anti-join insert: a second run adds nothing."""

from __future__ import annotations

from egress.plans import access


def test_register_twice(spark, sf001):
    registry = access.open_registry(spark, sf001)
    first = access.register_release_resources(spark, sf001, registry)
    assert first.where("is_new").count() > 0
    second = access.register_release_resources(spark, sf001, registry)
    assert second.where("is_new").count() == 0
    assert second.count() == first.count()
    res = registry.resources()
    assert res.count() == res.dropDuplicates(["project_name", "resource_name"]).count()
    assert res.where("parameters like '%password%' or parameters like '%user%'").count() == 0


def test_grants_twice(spark, odd):
    registry = access.open_registry(spark, odd)
    access.grant_release_access(spark, odd, registry)
    assert access.grant_release_access(spark, odd, registry).count() == 0
