VALUES ('AU', '10', 'AUS_GST_10'), ('AU', '0', 'AUS_GST_0'),
       ('NZ', '15', 'NZL_GST_15'), ('NZ', '0', 'NZL_GST_0')
