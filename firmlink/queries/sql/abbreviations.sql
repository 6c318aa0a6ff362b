-- Postal abbreviations, as word:abbreviation.
SELECT ['northwest:nw', 'northeast:ne', 'southwest:sw', 'southeast:se', 'street:st', 'avenue:ave', 'boulevard:blvd',
        'road:rd', 'drive:dr', 'lane:ln', 'parkway:pkwy', 'highway:hwy', 'suite:ste']
