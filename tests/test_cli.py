"""The command line runs config validation and an export-based ingest."""

from __future__ import annotations

import os

from silverline import cli


def test_ingest_from_an_export(spark, tables_dir, scratch_dir):
    configs = os.path.join(scratch_dir, "configs")
    os.makedirs(configs)
    # A made-up domain config for the test.
    with open(os.path.join(configs, "shop.yaml"), "w") as fh:
        fh.write("domain: shop\nsources:\n  - type: database\n    tables:\n"
                 "      - {table_name: shop_users, destination_path: shop/users/}\n")
    with open(os.path.join(configs, "notes.txt"), "w") as fh:
        fh.write("ignored\n")
    open(os.path.join(configs, "empty.yaml"), "w").close()
    assert cli.main(["validate-configs", "--configs", configs]) == 0
    lake = os.path.join(scratch_dir, "lake")
    assert cli.main(["ingest", "--configs", configs, "--lake", lake, "--export-dir", tables_dir]) == 0
    landed = spark.read.parquet(os.path.join(lake, "bronze", "shop", "users", "shop_users.parquet"))
    assert landed.count() == spark.read.parquet(f"{tables_dir}/shop_users.parquet").count()


def test_each_source_is_read_from_its_own_connection(spark, scratch_dir):
    # Made-up configs and exports for the test: two databases hold a table of the same name.
    configs, lake = os.path.join(scratch_dir, "configs"), os.path.join(scratch_dir, "lake")
    os.makedirs(configs)
    options = ["--configs", configs, "--lake", lake]
    for name, rows in (("east", 2), ("west", 5)):
        spark.range(rows).write.parquet(os.path.join(scratch_dir, name, "users.parquet"))
        options += ["--connection", f"{name}={os.path.join(scratch_dir, name)}"]
    for name in ("east", "west", "lost"):
        with open(os.path.join(configs, f"{name}.yaml"), "w") as fh:
            fh.write(f"domain: {name}\nsources:\n  - type: database\n    connection_id: {name}\n    tables:\n"
                     f"      - {{table_name: users, destination_path: {name}/}}\n")
    assert cli.main(["ingest", *options]) == 1  # one connection has no source
    landed = {name: spark.read.parquet(os.path.join(lake, "bronze", name, "users.parquet")).count()
              for name in ("east", "west")}
    assert landed == {"east": 2, "west": 5} and not os.path.exists(os.path.join(lake, "bronze", "lost"))


def test_config_folder_lists_every_file(spark, scratch_dir):
    from silverline.sources.configs import config_validation, read_config_folder

    folder = os.path.join(scratch_dir, "cfg")
    os.makedirs(folder)
    open(os.path.join(folder, "empty.yaml"), "w").close()
    with open(os.path.join(folder, "a.yaml"), "w") as fh:
        fh.write("domain: a\n")
    got = {r.file_name: r.status for r in config_validation(read_config_folder(spark, folder)).collect()}
    assert got == {"empty.yaml": "empty", "a.yaml": "loaded"}
    assert read_config_folder(spark, os.path.join(scratch_dir, "missing")).count() == 0
