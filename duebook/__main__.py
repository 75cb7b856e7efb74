from duebook.cli import main

raise SystemExit(main())
