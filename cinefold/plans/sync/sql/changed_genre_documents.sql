SELECT id, name, modified FROM genre WHERE modified > TIMESTAMPTZ '2024-06-01 00:00:00+00'
