SELECT unnest(['Triassic', 'Jurassic', 'Cretaceous']) AS period_group, unnest([1, 2, 3]) AS period_no
