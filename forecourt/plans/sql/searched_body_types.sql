SELECT unnest([
    'compact', 'convertible', 'coupe', 'suv%2Foff-road%2Fpick-up', 'station-wagon', 'sedans', 'van',
    'transporter', 'other'
]) AS body_type
