"""Release copies keep links and hide ids and names. Ids, names and secrets are made up for the test."""

import hashlib
import hmac

from tables import write_tables

from forumops.plans import privacy


def test_pseudonyms_link_rows(spark, tmp_dir):
    comments = [{"Id": 1, "UserId": 8}, {"Id": 2, "UserDisplayName": "8"}, {"Id": 3, "UserDisplayName": "id:8"}, {"Id": 4},
                {"Id": 5, "UserDisplayName": ""}, {"Id": 6, "UserId": 8, "UserDisplayName": "x"}, {"Id": 6, "UserId": 8, "UserDisplayName": "x"}]
    folder = write_tables(spark, tmp_dir, comments=comments, users=[{"Id": 8, "DisplayName": "Ann", "Location": "Ulm"}],
                          posts=[{"Id": 1, "OwnerUserId": 8, "LastEditorUserId": 8}, {"Id": 2, "OwnerDisplayName": "8"}])
    out = f"{tmp_dir}/out"
    privacy.run_pseudonymize_export(spark, folder, out, "a")
    users, posts, written = (spark.read.parquet(f"{out}/{t}").collect() for t in ("users", "posts", "comments"))
    by_id = {r.Id: r.author for r in written}
    key = hashlib.sha256(b"a").digest()
    assert len(written) == 7 and by_id[1] == by_id[6] == users[0].account == hmac.new(key, b"id:8", "sha256").hexdigest()
    assert by_id[4] is None and by_id[5] is None and len({by_id[k] for k in (1, 2, 3)}) == 3
    assert {r.Id: (r.author, r.last_editor) for r in posts} == {1: (by_id[1], by_id[1]), 2: (by_id[2], None)}
    assert not {"DisplayName", "Location", "Id"} & set(users[0].asDict())
    other = {r.author for r in privacy.pseudonymize_export(spark, folder).collect()} - {None}
    assert other and not other & set(by_id.values())
