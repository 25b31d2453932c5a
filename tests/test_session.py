from retailforge.session import RECOMMENDED_CONF, scale_conf, shared_dir


def test_scale_conf_sizes_partitions():
    conf = scale_conf(100 << 40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    small = scale_conf(10 << 20, cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(conf["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]) == 4 * (256 << 20)


def test_recommended_settings_are_applied(spark):
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value
    assert shared_dir(spark)
